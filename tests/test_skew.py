"""Test that salted joins and sliced windows split hot keys across partitions without changing results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    input_file_name,
    lit,
    median,
    spark_partition_id,
    when,
    xxhash64,
)

from evenkeel import settings
from evenkeel.operators.scans import approximate_sample
from evenkeel.operators.skew import detect_hot_keys, lookup
from evenkeel.operators.timeline import (
    Timeline,
    running_max,
    least,
    running_sum,
    with_median,
)
from tests.support import to_multiset, frame

NUM_ROWS = 30_000


@pytest.fixture(scope="module")
def shuffling_spark(spark):
    """Return a session configured to shuffle small inputs as it would large ones."""
    session = spark.newSession()
    session.conf.set(settings.HOT_KEY_ROWS.key, 2000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def make_skewed_df(spark, hot_key):
    key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id"))
    return spark.range(NUM_ROWS, numPartitions=8).withColumn("key", key)


def get_max_partition_size(df):
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow().select(["task"])
    )
    return max(to_multiset(partition_ids).values())


def test_detects_only_skewed_keys_as_hot(shuffling_spark):
    df = make_skewed_df(shuffling_spark, 7)
    expected = df.where("key = 7").select(xxhash64("key")).first()[0]
    assert detect_hot_keys(df, [col("key")]) == [expected]
    assert detect_hot_keys(df, [col("id")]) == []
    assert detect_hot_keys(shuffling_spark.range(500_000), [col("id") % 100]) == []


def test_detects_hot_key_in_highly_compressed_data(spark, tmp_path):
    spark.range(2_000_000).select(lit(7).alias("key")).write.parquet(
        str(tmp_path / "t")
    )
    assert sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 50_000
    assert len(detect_hot_keys(spark.read.parquet(str(tmp_path / "t")), ["key"])) == 1


def test_sampling_reads_subset_of_files(shuffling_spark, tmp_path):
    make_skewed_df(shuffling_spark, 7).write.option("maxRecordsPerFile", 500).parquet(
        str(tmp_path / "t")
    )
    session = shuffling_spark.newSession()
    session.conf.set(settings.SAMPLE_FILES.key, 15)
    session.conf.set(settings.HOT_KEY_ROWS.key, 500)
    df = session.read.parquet(str(tmp_path / "t")).select("key").where("key > 0")
    assert (
        0 < len(to_multiset(approximate_sample(df, 0.2).select(input_file_name()))) < 40
    )
    assert (
        len(detect_hot_keys(df, ["key"]))
        == len(detect_hot_keys(df.union(df), ["key"]))
        == 1
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_salts_hot_key_across_partitions(shuffling_spark, hot_key):
    df = make_skewed_df(shuffling_spark, hot_key)
    lookup_df = shuffling_spark.range(100).select(
        col("id").cast("int").alias("key"), -col("id")
    )
    unsalted = df.join(lookup_df, "key", "left")
    salted = lookup(df, lookup_df, ["key"])
    assert to_multiset(salted) == to_multiset(
        unsalted.select("id", "key", lookup_df[1])
    )
    assert (
        get_max_partition_size(salted)
        < NUM_ROWS / 4
        < NUM_ROWS / 3
        < get_max_partition_size(unsalted)
    )


def test_timeline_splits_skewed_group_across_partitions(shuffling_spark):
    df = make_skewed_df(shuffling_spark, -1)
    sliced = Timeline.of(df, ["key"], ["id"]).through(n=running_sum(col("id"))).rows
    unsliced = df.withColumn(
        "n", F.sum("id").over(Window.partitionBy("key").orderBy("id"))
    )
    assert to_multiset(sliced) == to_multiset(unsliced)
    assert (
        get_max_partition_size(sliced)
        < NUM_ROWS / 4
        < NUM_ROWS / 3
        < get_max_partition_size(unsliced)
    )


@pytest.fixture
def groups(any_spark):
    rng = random.Random(0)
    keys = ["hot"] * 20 + [None] * 10 + list("abcdefghijklmnopqrstuvwxyz")
    rows = [
        (rng.choice(keys), rng.randrange(4), n, rng.choice([None, -3, 5, n]))
        for n in range(150)
    ]
    return frame(any_spark, rows, "key string, at int, id int, value int")


def test_timeline_matches_native_window_functions(groups):
    value = col("value")
    window = Window.partitionBy("key").orderBy("at", "id")
    preceding_max = F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    expected = groups.withColumn("high", preceding_max).select(
        "*",
        F.sum("high").over(window),
        F.min(value).over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    timeline = Timeline.of(groups, ["key"], ["at", "id"]).before(
        high=running_max(value)
    )
    timeline = timeline.through(n=running_sum(col("high"))).after(low=least(value))
    assert to_multiset(timeline.rows) == to_multiset(expected)


def test_median_is_exact(groups):
    df = groups.dropna(subset="value")
    window = Window.partitionBy("key")
    expected = df.select("*", median("value").over(window), count("*").over(window))
    assert to_multiset(
        with_median(df, ["key"], "value", "median", unique="id")
    ) == to_multiset(expected)
