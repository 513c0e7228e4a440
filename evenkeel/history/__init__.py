"""Run history: the ledger that jobs write, and the analytics and models built on it."""
