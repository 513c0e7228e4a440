import os

import pytest

from evenkeel import settings
from evenkeel.llm.components import MAX_EDGES_PER_TASK
from evenkeel.llm.tiles import TILE_SIZE


@pytest.fixture(scope="session")
def crowded_spark(spark):
    """A session with low thresholds, so small inputs exercise the skew and large-input paths."""
    session = spark.newSession()
    thresholds = {
        TILE_SIZE: 8,
        MAX_EDGES_PER_TASK: 20,
        settings.HOT_KEY_ROWS: 4,
        settings.BROADCAST_ROWS: 4,
    }
    for setting, value in thresholds.items():
        session.conf.set(setting.key, value)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    return session


@pytest.fixture(params=["spark", "crowded_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tokenizer_folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail("set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json")
    return os.environ["TOKENIZER_DIR"]
