"""Entry point for ``python -m evenkeel`` and for ``spark-submit evenkeel/__main__.py``."""

import sys

from evenkeel.cli import main

sys.exit(main())
