"""Match the stale rows of a keyless replica to their newer versions in the source."""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    exp,
    first,
    get,
    lit,
    log,
    posexplode,
    struct,
    when,
    xxhash64,
)

from evenkeel.functions.columns import all_matching_labels, named, coalesce_zero
from evenkeel.functions.content import Content
from evenkeel.functions.times import seconds_between
from evenkeel.operators.digests import (
    DIGEST_COLUMNS,
    null_safe_hash,
    with_normalized_columns,
)
from evenkeel.operators.neighbours import find_nearest_by_signature, with_position
from evenkeel.operators.skew import detect_hot_keys, lookup
from evenkeel.workspace import materialize

# Probability that an edit changes a given column, including the time column.
_EDIT_PROBABILITY = 0.2

# Time shifts are modeled as log-uniform from a microsecond to decades, in either direction.
_TIME_SHIFT_LOG_RANGE = 2 * math.log(1e9 / 1e-6)

_MIN_SPAN_SECONDS = 86_400.0


def match_changed_rows(
    source_df: DataFrame,
    dest_df: DataFrame,
    content: Content,
    *,
    key: str,
    time_column: str,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Match each distinct row found only in ``dest_df`` to its most likely newer source version.

    There is no limit on the number of edits or the time difference. Pairs are scored by
    probabilistic record linkage (Fellegi and Sunter 1969): agreement on a rare value raises the
    score strongly, while edits and time difference lower it. The ``confidence`` weighs that score
    against the probability that an unrelated source row is equally similar. Ties go to the smaller
    ``key``. The match may also be in ``dest_df``, since a sync appends it and keeps the old version.

    Blocking avoids an all-pairs comparison. Each row gets signatures over all columns, all but
    one, every third, each single column and no columns, so some still match after any edits. A
    single sort by time finds its nearest neighbours per signature, and only those are scored.

    Returns:
        Each distinct stale row with its ``stale_copies`` count; the match's ``source_<key>``,
        ``changed_columns`` and ``time_shift_s``, all null if unmatched; the ``confidence`` in the
        best candidate; and a ``verdict`` of ``changed`` or ``deleted``.
    """
    value_cols = [name for name in content.names if name != time_column]
    hash_cols = [f"_hash_{i}" for i in range(len(value_cols))]
    sort_cols = ["_time", *hash_cols]

    def hash_columns(
        df: DataFrame, *extra_cols: Column, is_large: bool = True
    ) -> DataFrame:
        normalized_df, normalized_cols = with_normalized_columns(
            df, content, is_large=is_large
        )
        normalized_cols = [
            col
            for name, col in zip(content.names, normalized_cols)
            if name != time_column
        ]
        hash_exprs = (
            null_safe_hash(col).alias(name)
            for col, name in zip(normalized_cols, hash_cols)
        )
        return normalized_df.select(
            named(time_column).alias("_time"), *hash_exprs, *extra_cols
        )

    current_df = hash_columns(source_df, named(key).alias("key")).groupBy(*sort_cols)
    current_df = materialize(current_df.agg(F.min("key").alias("key")), "current")

    digest_exprs = {
        name: null_safe_hash(*sort_cols, seed=seed)
        for seed, name in enumerate(DIGEST_COLUMNS)
    }
    source_digests_df = current_df.withColumns(digest_exprs).select(
        *DIGEST_COLUMNS, lit(True).alias("_known")
    )
    hot_keys = detect_hot_keys(
        dest_df,
        list(digest_exprs.values()),
        lambda sample_df: hash_columns(sample_df, is_large=False),
    )
    output_row = struct(
        *(named(name) for name in dest_df.columns if name in content.names)
    )
    stale_df = (
        lookup(
            hash_columns(dest_df, output_row.alias("_row")),
            source_digests_df,
            digest_exprs,
            hot=hot_keys,
        )
        .where(F.col("_known").isNull())
        .groupBy(*sort_cols)
        .agg(first("_row").alias("_row"), count("*").alias("stale_copies"))
    )
    combined_df = current_df.unionByName(
        materialize(stale_df, "stale"), allowMissingColumns=True
    )
    combined_df = with_position(combined_df, sort_cols)
    is_stale = F.col("stale_copies").isNotNull()

    candidates_df = _find_best_candidates(combined_df, is_stale, hash_cols)
    confidence = coalesce_zero(1 / (1 + exp(F.col("best.doubt"))))
    best_match = when(confidence >= min_confidence, F.col("best"))
    change_flags = {
        name: ~best_match["agrees"][i]
        for i, name in enumerate([time_column, *value_cols])
    }
    scored_df = combined_df.where(is_stale).join(
        candidates_df, F.col("position") == F.col("question"), "left"
    )
    return scored_df.select(
        "_row.*",
        "stale_copies",
        best_match["key"].alias(f"source_{key}"),
        when(best_match.isNotNull(), all_matching_labels(change_flags)).alias(
            "changed_columns"
        ),
        best_match["shift"].alias("time_shift_s"),
        confidence.alias("confidence"),
        when(best_match.isNull(), "deleted").otherwise("changed").alias("verdict"),
    )


def _blocking_signatures(hash_cols: list[str]) -> list[Column]:
    indices = tuple(range(len(hash_cols)))
    subsets = [indices, (), *(indices[start::3] for start in range(3))]
    subsets += [
        subset for i in indices for subset in ((i,), indices[:i] + indices[i + 1 :])
    ]
    return [
        xxhash64(lit(subset_id), *(hash_cols[i] for i in subset))
        for subset_id, subset in enumerate(dict.fromkeys(subsets))
    ]


def _find_best_candidates(
    df: DataFrame, is_stale: Column, hash_cols: list[str]
) -> DataFrame:
    """Return the ``best`` candidate for each stale row, keyed by its position (``question``).

    The candidate's ``doubt`` is the log odds that the match is coincidental.
    """
    stale_df = df.where(is_stale)
    current_df = df.where(~is_stale)
    row_count, span_seconds = current_df.agg(
        count("*"), seconds_between(F.min("_time"), F.max("_time"))
    ).first()
    row_count, span_seconds = max(row_count, 1), max(
        span_seconds or 0, _MIN_SPAN_SECONDS
    )
    time_shift = seconds_between(F.col("_then"), F.col("_time"))
    time_likelihood_ratio = when(
        time_shift != 0, span_seconds / (_TIME_SHIFT_LOG_RANGE * F.abs(time_shift))
    ).otherwise(1.0)

    def log_likelihood_ratio(is_equal: Column, frequency: Column) -> Column:
        ratio = when(
            is_equal, (1 - _EDIT_PROBABILITY) * row_count / frequency
        ).otherwise(_EDIT_PROBABILITY)
        return coalesce_zero(log(ratio))

    value_hashes = [null_safe_hash("_time"), *map(F.col, hash_cols)]
    agreements = [F.col(f"_old_{i}") == value for i, value in enumerate(value_hashes)]
    match_weights = [
        log_likelihood_ratio(is_equal, F.col(f"_others_{i}"))
        for i, is_equal in enumerate(agreements)
    ]
    scored_candidate = struct(
        reduce(
            operator.sub, match_weights, log(row_count / time_likelihood_ratio)
        ).alias("doubt"),
        "key",
        array(*agreements).alias("agrees"),
        time_shift.alias("shift"),
    )
    old_hashes = (value.alias(f"_old_{i}") for i, value in enumerate(value_hashes))
    old_hashes = stale_df.select(
        F.col("position").alias("question"), F.col("_time").alias("_then"), *old_hashes
    )
    return (
        find_nearest_by_signature(df, is_stale, _blocking_signatures(hash_cols))
        .join(current_df, F.col("answer") == F.col("position"))
        .join(old_hashes, "question")
        .join(
            _estimate_value_frequencies(stale_df, current_df, value_hashes), "question"
        )
        .groupBy("question")
        .agg(F.min(scored_candidate).alias("best"))
    )


def _estimate_value_frequencies(
    stale_df: DataFrame, current_df: DataFrame, value_hashes: list[Column]
) -> DataFrame:
    """Estimate how many current rows, other than the true match, share each value of a stale row.

    Counts are smoothed by the column's duplicate rate, so a value seen once is expected to recur
    at about that rate. Nulls get no estimate, since two nulls are not evidence of a match.
    """
    stale_values_df, current_values_df = (
        df.select("position", posexplode(array(*value_hashes)).alias("place", "value"))
        for df in (stale_df, current_df)
    )
    counts_df = materialize(
        current_values_df.groupBy("place", "value").count(), "values"
    )
    # Even with very few rows, assume that any column except the time column may have duplicates.
    pseudocount = when(F.col("place") > 0, 1.0).otherwise(1 / _MIN_SPAN_SECONDS)
    duplicate_rate = (F.sum("count") - count("*") + pseudocount) / (F.sum("count") + 1)
    duplicate_rates = [
        rate
        for _, rate in sorted(counts_df.groupBy("place").agg(duplicate_rate).collect())
    ]
    frequency = (
        F.col("count") - 1 + get(lit(duplicate_rates).cast("array<double>"), "place")
    )
    frequency = when(F.col("value") != null_safe_hash("NULL"), frequency)
    pivot_aggs = (
        F.sum(when(F.col("place") == i, F.col("others"))).alias(f"_others_{i}")
        for i in range(len(value_hashes))
    )
    return (
        lookup(stale_values_df, counts_df, ["place", "value"])
        .select(F.col("position").alias("question"), "place", frequency.alias("others"))
        .groupBy("question")
        .agg(*pivot_aggs)
    )
