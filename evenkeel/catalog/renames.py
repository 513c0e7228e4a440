"""Suggest column renames by matching a table's source-only and target-only columns.

Columns are never cross-joined within a table. Each gets a few blocking keys (its name without a
leading or trailing word, its rank in the gap between shared columns), and two columns that share a
key become a candidate pair. So do two whose names are a candidate in several other databases.
Scoring uses statistics from all databases: a rename pattern scores higher the more databases use
it, and a name scores lower the more often it is added or dropped without a replacement.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    exp,
    greatest,
    inline,
    lit,
    log,
    max_by,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    to_json,
    upper,
    when,
)

from evenkeel.catalog.diff import column_pairs, filter_to_shared_tables
from evenkeel.catalog.snapshot import TABLE_KEY, Catalog
from evenkeel.functions.columns import all_matching_labels, coalesce_zero
from evenkeel.operators.frames import DEST, SOURCE, is_side
from evenkeel.operators.skew import lookup
from evenkeel.operators.timeline import Timeline, running_max, running_sum
from evenkeel.workspace import materialize

# Each feature's contribution to the log-odds of a rename.
PRIOR_LOG_ODDS = -3.0
FEATURE_WEIGHTS = {
    "same_stem": 2.5,
    "same_type": 2.0,
    "same_gap": 0.75,
    "same_place": 0.75,
}
UNREPLACED_WEIGHT = -6.0

_PLACEHOLDER = "{}"
_FIRST_WORD_PATTERN = r"(?s)^([\p{L}\p{N}]+[^\p{L}\p{N}]+)(.+)$"
_LAST_WORD_PATTERN = r"(?s)^(.+?)([^\p{L}\p{N}]+[\p{L}\p{N}]+|\p{N}+)$"


def suggest_renames(catalog: Catalog, min_confidence: float = 0.5) -> DataFrame:
    """Return likely renames, with each column in at most one suggestion.

    Returns:
        The table, ``source_column`` and ``dest_column``; ``pattern``, such as ``{} -> x_{}``, or
        null if the names are unrelated; ``pattern_databases``, the number of databases with this
        pattern (or this exact pair of names); ``evidence``; and ``confidence`` from 0 to 1.
    """
    unmatched = materialize(_unmatched_columns(catalog), "strays")
    candidates = materialize(_candidate_pairs(unmatched), "renames")
    support = candidates.groupBy("habit").agg(
        count_distinct("source_db").alias("pattern_databases")
    )
    scored = lookup(candidates, support, ["habit"])
    unreplaced = _unreplaced_ratios(unmatched)
    for side in (SOURCE, DEST):
        ratios = unreplaced.where(is_side(side)).select(
            F.col("column_name").alias(f"{side}_column"),
            F.col("share").alias(f"{side}_share"),
        )
        scored = lookup(scored, ratios, [f"{side}_column"], sample_from=candidates)

    # A shared stem is enough evidence to skip the penalty, however often the column is dropped.
    penalty = when(~F.col("same_stem"), greatest("source_share", "dest_share"))
    log_odds = (
        sum(
            (
                weight * F.col(name).cast("int")
                for name, weight in FEATURE_WEIGHTS.items()
            ),
            lit(PRIOR_LOG_ODDS),
        )
        + log("pattern_databases")
        + UNREPLACED_WEIGHT * coalesce_zero(penalty)
    )
    suggestions = scored.select(
        *TABLE_KEY,
        "source_column",
        "dest_column",
        "pattern",
        "pattern_databases",
        all_matching_labels({name: F.col(name) for name in FEATURE_WEIGHTS}).alias(
            "evidence"
        ),
        F.round(1 / (1 + exp(-log_odds)), 4).alias("confidence"),
    ).where(F.col("confidence") >= min_confidence)
    for column in ("source_column", "dest_column"):
        best = max_by(struct("*"), struct("confidence", "source_column", "dest_column"))
        suggestions = (
            suggestions.groupBy(*TABLE_KEY, column).agg(best.alias("b")).select("b.*")
        )
    return suggestions


def _unmatched_columns(catalog: Catalog) -> DataFrame:
    """Return the columns of shared tables that exist on only one ``side``.

    ``follows`` is the name of the nearest preceding shared column.
    """
    is_shared = F.col(SOURCE).isNotNull() & F.col(DEST).isNotNull()
    columns = column_pairs(catalog, "side", "ordinal_position", "udt_name").select(
        *TABLE_KEY,
        "column_name",
        is_shared.alias("shared"),
        inline(array_compact(array(SOURCE, DEST))),
    )
    order = ["ordinal_position", "column_name"]
    timeline = Timeline.of(
        columns, [*TABLE_KEY, "side"], order, sample_from=catalog.columns
    )
    anchored = timeline.before(
        anchor=running_max(when(F.col("shared"), struct(*order)))
    ).rows
    follows = coalesce("anchor.column_name", lit("")).alias("follows")
    unmatched = anchored.where(~F.col("shared")).select(
        *TABLE_KEY, "side", "udt_name", *order, follows
    )
    gap_key = [*TABLE_KEY, "side", "follows", "udt_name"]
    ranked = (
        Timeline.of(unmatched, gap_key, order)
        .before(ahead=running_sum(lit(1)))
        .after(behind=running_sum(lit(1)))
    )
    return filter_to_shared_tables(ranked.rows.fillna(0, ["ahead", "behind"]), catalog)


def _candidate_pairs(unmatched: DataFrame) -> DataFrame:
    source, dest = F.col(SOURCE), F.col(DEST)
    keyed = unmatched.select("*", inline(_blocking_keys(F.col("column_name"))))
    source_df, dest_df = (_pack_columns(keyed, side, "clue") for side in (SOURCE, DEST))
    # One shared word, as in created_at and seen_at, is not evidence; one name must match in full.
    # Few columns of a table share a full name or a position, so neither join produces many pairs.
    is_full_name = [
        coalesce(col["shape"] == _PLACEHOLDER, lit(True)) for col in (source, dest)
    ]
    matches = source_df.where(is_full_name[0]).join(dest_df, [*TABLE_KEY, "clue"])
    matches = matches.union(
        source_df.join(dest_df.where(is_full_name[1]), [*TABLE_KEY, "clue"])
    )
    matches = materialize(matches.drop("clue"), "clues")
    pairs = (
        matches.unionByName(_cross_database_matches(unmatched, matches))
        .groupBy(
            *TABLE_KEY,
            source["column_name"].alias("source_column"),
            dest["column_name"].alias("dest_column"),
            (source["udt_name"] == dest["udt_name"]).alias("same_type"),
            (source["place"]["follows"] == dest["place"]["follows"]).alias("same_gap"),
            (source["place"] == dest["place"]).alias("same_place"),
        )
        .agg(
            F.min(concat(source["shape"], lit(" -> "), dest["shape"])).alias("pattern")
        )
    )
    name_pair = concat_ws(" -> ", "source_column", "dest_column")
    return pairs.withColumns(
        {
            "same_stem": F.col("pattern").isNotNull(),
            "habit": coalesce("pattern", name_pair),
        }
    )


def _cross_database_matches(unmatched: DataFrame, matches: DataFrame) -> DataFrame:
    """Pair columns of the same table whose names are matched in more than one database."""
    names = [
        F.col(side)["column_name"].alias(f"{side}_name") for side in (SOURCE, DEST)
    ]
    support = matches.groupBy(*names).agg(
        count_distinct("source_db").alias("databases")
    )
    with_null_shape = unmatched.withColumn("shape", lit(None).cast("string"))
    source_df, dest_df = (
        _pack_columns(with_null_shape, side, F.col("column_name").alias(f"{side}_name"))
        for side in (SOURCE, DEST)
    )
    candidates = source_df.join(
        materialize(support.where(F.col("databases") > 1), "habits"), "source_name"
    )
    return candidates.join(dest_df, [*TABLE_KEY, "dest_name"]).select(*matches.columns)


def _pack_columns(columns: DataFrame, side: str, beside: Column | str) -> DataFrame:
    position = struct("follows", "ahead", "behind").alias("place")
    packed = struct("column_name", "udt_name", position, "shape").alias(side)
    return columns.where(is_side(side)).select(*TABLE_KEY, beside, packed)


def _blocking_keys(name: Column) -> Column:
    """Return structs of a blocking key (``clue``) and, for name stems, a template (``shape``)."""

    def key_struct(key: Column, template: Column) -> Column:
        return struct(key.alias("clue"), template.cast("string").alias("shape"))

    def stem(text: Column) -> Column:
        normalized = regexp_replace(upper(text), r"[^\p{L}\p{N}]", "")
        return when(normalized != "", normalized)

    prefix, without_prefix = (
        regexp_extract(name, _FIRST_WORD_PATTERN, group) for group in (1, 2)
    )
    without_suffix, suffix = (
        regexp_extract(name, _LAST_WORD_PATTERN, group) for group in (1, 2)
    )
    return array(
        key_struct(stem(name), lit(_PLACEHOLDER)),
        key_struct(stem(without_prefix), concat(prefix, lit(_PLACEHOLDER))),
        key_struct(
            nullif(stem(without_suffix), stem(without_prefix)),
            concat(lit(_PLACEHOLDER), suffix),
        ),
        key_struct(to_json(struct("follows", "udt_name", "ahead")), lit(None)),
        key_struct(to_json(struct("follows", "udt_name", "behind")), lit(None)),
    )


def _unreplaced_ratios(unmatched: DataFrame) -> DataFrame:
    """Return, per side and column name, the smoothed fraction of tables with no replacement.

    A replacement is any unmatched column of the same type on the other side.
    """
    type_key = [*TABLE_KEY, "udt_name"]
    flags = unmatched.groupBy(*type_key).agg(
        (F.min("side") == F.max("side")).alias("unreplaced")
    )
    ratio = count_if("unreplaced") / (count("*") + 1)
    return (
        unmatched.join(flags, type_key)
        .groupBy("side", "column_name")
        .agg(ratio.alias("share"))
    )
