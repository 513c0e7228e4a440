"""Compact row digests, used to compare tables without shuffling full rows.

A digest is a pair of 64-bit hashes with different seeds. The probability of any accidental
collision in a trillion rows is about one in 10**15. Unlike ``Content.fingerprint``, it does not
resist deliberate collisions, but it is much cheaper to compute, shuffle and sort.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, desc, octet_length

from evenkeel.errors import SchemaError
from evenkeel.functions.columns import named, quoted, unique_column_name
from evenkeel.functions.content import Content
from evenkeel.operators.scans import (
    estimate_size_bytes,
    approximate_sample,
    ensure_parallelism,
)
from evenkeel.settings import JSON_SAMPLE_BYTES

DIGEST_COLUMNS = ["_digest_0", "_digest_1"]

# Limits on entry count and entry size for the lookup table of frequent JSON strings.
_MAX_FREQUENT_TEXTS = 50_000
_MAX_FREQUENT_TEXT_BYTES = 256

# Sample a scan only if its size is known and is at least this multiple of the sample size.
_MIN_SAMPLES_PER_SCAN = 2
_UNKNOWN_SIZE_BYTES = 2**55


def with_digest(
    scan: DataFrame, content: Content, *, is_large: bool = True
) -> DataFrame:
    """Add ``DIGEST_COLUMNS`` to ``scan``. Either column is enough for a sketch or checksum."""
    if conflicting_cols := [
        name for name in scan.columns if name.lower() in DIGEST_COLUMNS
    ]:
        raise SchemaError(
            f"the column names {conflicting_cols} are reserved for digests"
        )
    df, normalized_cols = with_normalized_columns(scan, content, is_large=is_large)
    digest_exprs = [
        null_safe_hash(*normalized_cols, seed=seed).alias(name)
        for seed, name in enumerate(DIGEST_COLUMNS)
    ]
    return df.select(*map(quoted, scan.columns), *digest_exprs)


def with_normalized_columns(
    scan: DataFrame, content: Content, *, is_large: bool = True
) -> tuple[DataFrame, list[str]]:
    """Add a hashable form of each content column; return the DataFrame and the added names.

    JSON parsing costs several times as much as everything else. Unless ``is_large`` is false, it
    is parallelized across all cores, and strings that repeat in a sample are parsed once into a
    broadcast lookup table. All other strings are parsed per row.
    """
    df = scan
    normalized_exprs = dict(content.hashable_forms)
    if is_large and content.json_names:
        df = ensure_parallelism(scan)
        size_bytes = estimate_size_bytes(scan)
        sample_bytes = JSON_SAMPLE_BYTES.of(scan.sparkSession)
        if _MIN_SAMPLES_PER_SCAN * sample_bytes <= size_bytes < _UNKNOWN_SIZE_BYTES:
            for i, name in enumerate(content.json_names):
                sample_df = approximate_sample(scan, sample_bytes / size_bytes)
                parsed_col = unique_column_name(f"_known_{i}", scan.columns)
                lookup_df = _frequent_texts(sample_df, name).withColumn(
                    parsed_col, normalized_exprs[name]
                )
                df = df.join(broadcast(lookup_df), name, "left")
                normalized_exprs[name] = coalesce(parsed_col, normalized_exprs[name])
    normalized_cols = [
        unique_column_name(f"_form_{i}", scan.columns)
        for i in range(len(normalized_exprs))
    ]
    return (
        df.withColumns(dict(zip(normalized_cols, normalized_exprs.values()))),
        normalized_cols,
    )


def null_safe_hash(*sql_exprs: str, seed: int = 0) -> Column:
    """Hash SQL expressions with a null flag for each.

    ``xxhash64`` skips nulls, so ``(NULL, x)`` and ``(x, NULL)`` would otherwise collide.
    """
    hash_args = "".join(f", {expr} IS NULL, {expr}" for expr in sql_exprs)
    return F.expr(f"xxhash64({seed}{hash_args})")


def _frequent_texts(sample_df: DataFrame, column: str) -> DataFrame:
    text = named(column)
    grouped = sample_df.where(octet_length(text) <= _MAX_FREQUENT_TEXT_BYTES).groupBy(
        text
    )
    repeated_df = grouped.agg(count("*").alias("_rows")).where(col("_rows") > 1)
    return repeated_df.orderBy(desc("_rows")).limit(_MAX_FREQUENT_TEXTS).select(text)
