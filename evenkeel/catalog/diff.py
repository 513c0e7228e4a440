"""Detect drift between source and target catalogs. All names are matched exactly.

Comparisons are keyed at table granularity or finer, so a database that accounts for a large part
of the catalog does not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    equal_null,
    explode,
    inline,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from evenkeel.catalog.snapshot import FOREIGN_KEY, INDEX, TABLE_KEY, Catalog
from evenkeel.functions.columns import (
    all_matching_labels,
    any_of,
    first_matching_label,
    coalesce_zero,
)
from evenkeel.operators.frames import DEST, SOURCE, is_side, side_value, union_all

COLUMN_KEY = [*TABLE_KEY, "column_name"]
ENUM_KEY = ["source_db", "enum_name"]

IN_BOTH = "in_both"
ONLY_IN_SOURCE = "only_in_source"
ONLY_IN_DEST = "only_in_dest"

MISSING_IN_DEST = "missing_in_dest"
MISSING_IN_SOURCE = "missing_in_source"
TYPE_MISMATCH = "type_mismatch"
NULLABLE_MISMATCH = "nullable_mismatch"

# Indexes with this suffix back a primary key and are not treated as standalone indexes.
KEY_INDEX_SUFFIX = "_pkey"

_SIZE_COLUMNS = ("character_maximum_length", "numeric_precision", "numeric_scale")


def table_pairs(catalog: Catalog) -> DataFrame:
    """Return each table's ``presence`` and both row counts, using 0 for unknown or missing ones."""
    return (
        catalog.base_tables(SOURCE, DEST)
        .groupBy(*TABLE_KEY)
        .agg(
            _presence(bool_or(is_side(SOURCE)), bool_or(is_side(DEST))).alias(
                "presence"
            ),
            coalesce_zero(side_value(SOURCE, "row_count")).alias("source_rows"),
            coalesce_zero(side_value(DEST, "row_count")).alias("dest_rows"),
        )
    )


def filter_to_shared_tables(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Filter ``df`` to rows whose table exists in both source and target."""
    shared_tables = table_pairs(catalog).where(col("presence") == IN_BOTH)
    return df.join(shared_tables.select(*TABLE_KEY), TABLE_KEY)


def copy_state(source_rows: Column, dest_rows: Column) -> Column:
    """Classify copy progress by row counts only. Two empty tables are ``Not Migrated``."""
    states = {
        "Synced": (source_rows == dest_rows) & (source_rows > 0),
        "Not Migrated": dest_rows == 0,
        "Partial": dest_rows < source_rows,
    }
    return first_matching_label(states, "More in Dest")


def reconcile_row_counts(catalog: Catalog) -> DataFrame:
    state = copy_state(col("source_rows"), col("dest_rows"))
    return table_pairs(catalog).drop("presence").withColumn("state", state)


def column_pairs(catalog: Catalog, *attributes: Column | str) -> DataFrame:
    """Return each column's ``attributes`` as ``source`` and ``dest`` structs, null if missing."""
    source, dest = (
        catalog.columns.where(is_side(side)).select(
            *COLUMN_KEY, struct(*attributes).alias(side)
        )
        for side in (SOURCE, DEST)
    )
    return source.join(dest, COLUMN_KEY, "full")


def column_differences(catalog: Catalog) -> DataFrame:
    """Return shared-table columns missing on one side or differing in type name or nullability."""
    return filter_to_shared_tables(_column_findings(catalog), catalog)


def strict_column_differences(catalog: Catalog) -> DataFrame:
    """Return columns with the same type name but a different length, precision, scale or UDT.

    ``narrower`` flags a smaller limit in the target, which may truncate data.
    """
    source, dest = col(SOURCE), col(DEST)

    def compare_attribute(attribute: str) -> Column:
        source_value = source[attribute]
        dest_value = dest[attribute]
        is_narrower = dest_value.isNotNull() & (
            source_value.isNull() | (dest_value < source_value)
        )
        return struct(
            lit(attribute).alias("attribute"),
            source_value.cast("string").alias("source_value"),
            dest_value.cast("string").alias("dest_value"),
            when(lit(attribute in _SIZE_COLUMNS), is_narrower).alias("narrower"),
        )

    attributes = (*_SIZE_COLUMNS, "udt_name")
    findings = (
        column_pairs(catalog, "data_type", *attributes)
        .where((source["data_type"] == dest["data_type"]) & (source != dest))
        .select(*COLUMN_KEY, inline(array(*map(compare_attribute, attributes))))
        .where(~equal_null("source_value", "dest_value"))
    )
    return filter_to_shared_tables(findings, catalog)


def missing_constraints(catalog: Catalog) -> DataFrame:
    """Return shared tables' indexes and foreign keys missing from the target, matched by name."""
    return filter_to_shared_tables(_constraint_findings(catalog), catalog)


def enum_labels(catalog: Catalog) -> DataFrame:
    """Return each enum's labels in declaration order."""
    sorted_labels = sort_array(collect_list(struct("sort_order", "enum_label")))
    return catalog.enums.groupBy("source_db", "side", "enum_name").agg(
        sorted_labels["enum_label"].alias("labels"),
        count("*").cast("int").alias("label_count"),
    )


def enum_differences(catalog: Catalog) -> DataFrame:
    """Return enums missing on one side or with different label sets, listing those labels."""
    in_source = col("in_source")
    in_dest = col("in_dest")
    labels = catalog.enums.groupBy(*ENUM_KEY, "enum_label").agg(
        bool_or(is_side(SOURCE)).alias("in_source"),
        bool_or(is_side(DEST)).alias("in_dest"),
    )
    enums = labels.groupBy(*ENUM_KEY).agg(
        _presence(bool_or(in_source), bool_or(in_dest), "labels_differ").alias(
            "difference"
        ),
        _sorted_list("enum_label", in_source & ~in_dest).alias("missing_in_dest"),
        _sorted_list("enum_label", in_dest & ~in_source).alias("extra_in_dest"),
    )
    return enums.where(size("missing_in_dest") + size("extra_in_dest") > 0)


def with_column_changes(catalog: Catalog) -> DataFrame:
    """Return ``table_pairs`` with three sorted arrays of changed column names.

    The arrays are ``missing_in_dest``, ``missing_in_source`` and ``type_mismatch``. They are empty
    unless the table exists on both sides.
    """
    kinds = (MISSING_IN_DEST, MISSING_IN_SOURCE, TYPE_MISMATCH)
    agg_exprs = [
        _sorted_list("column_name", col("difference") == kind).alias(kind)
        for kind in kinds
    ]
    changes = _column_findings(catalog).groupBy(*TABLE_KEY).agg(*agg_exprs)
    is_shared = col("presence") == IN_BOTH
    return (
        table_pairs(catalog)
        .join(changes, TABLE_KEY, "left")
        .withColumns(
            {kind: coalesce(when(is_shared, col(kind)), array()) for kind in kinds}
        )
    )


def table_status(catalog: Catalog, *, compare_counts: bool = True) -> DataFrame:
    """Classify each shared table as ``schema_diff``, ``row_count_diff`` or ``identical``.

    If ``compare_counts`` is false, both row counts are reported as 0.
    """
    column_findings = _column_findings(catalog).select(
        *TABLE_KEY, lit("column").alias("kind")
    )
    constraint_findings = _constraint_findings(catalog).select(
        *TABLE_KEY, col("constraint_kind").alias("kind")
    )
    kinds = {
        "column_findings": "column",
        "missing_indexes": INDEX,
        "missing_foreign_keys": FOREIGN_KEY,
    }
    finding_counts = (
        column_findings.unionByName(constraint_findings)
        .groupBy(*TABLE_KEY)
        .agg(
            *(count_if(col("kind") == kind).alias(name) for name, kind in kinds.items())
        )
    )
    shared_tables = _compared_pairs(catalog, compare_counts).where(
        col("presence") == IN_BOTH
    )
    return (
        shared_tables.drop("presence")
        .join(finding_counts, TABLE_KEY, "left")
        .fillna(0, list(kinds))
        .withColumn(
            "status", classify_table_status(any_of(col(name) > 0 for name in kinds))
        )
    )


def classify_table_status(schema_differs: Column) -> Column:
    counts_differ = col("source_rows") != col("dest_rows")
    statuses = {"schema_diff": schema_differs, "row_count_diff": counts_differ}
    return first_matching_label(statuses, "identical")


def collect_findings(catalog: Catalog, *, compare_counts: bool = True) -> DataFrame:
    """Return all differences, tagged by ``subject``: table, column, index, foreign key or enum."""

    def to_findings(df: DataFrame, **columns: Column) -> DataFrame:
        output_cols = (
            "table_name",
            "subject",
            "name",
            "difference",
            "source_value",
            "dest_value",
        )
        null_defaults = {
            name: lit(None) for name in output_cols if name not in df.columns
        }
        filled_df = df.withColumns(null_defaults | columns)
        return filled_df.select(
            "source_db", *(col(name).cast("string") for name in output_cols)
        )

    is_shared = col("presence") == IN_BOTH
    tables = _compared_pairs(catalog, compare_counts)
    return union_all(
        [
            to_findings(
                tables.where(~is_shared | (col("source_rows") != col("dest_rows"))),
                subject=lit("table"),
                name=col("table_name"),
                difference=when(is_shared, "row_count_diff").otherwise(col("presence")),
                source_value=when(is_shared, col("source_rows")),
                dest_value=when(is_shared, col("dest_rows")),
            ),
            to_findings(
                column_differences(catalog),
                subject=lit("column"),
                name=col("column_name"),
            ),
            to_findings(
                missing_constraints(catalog),
                subject=col("constraint_kind"),
                name=col("constraint_name"),
                difference=lit(MISSING_IN_DEST),
            ),
            to_findings(
                enum_differences(catalog),
                subject=lit("enum"),
                name=col("enum_name"),
                source_value=to_json("missing_in_dest"),
                dest_value=to_json("extra_in_dest"),
            ),
        ]
    )


def summarize_findings(catalog: Catalog, findings: DataFrame) -> DataFrame:
    """Aggregate ``collect_findings`` output per catalog database, including view-only databases."""
    is_enum = col("subject") == "enum"
    differing_tables = (
        findings.where(~is_enum).groupBy(*TABLE_KEY).agg(lit(True).alias("differs"))
    )
    is_shared = col("presence") == IN_BOTH
    differs = col("differs").isNotNull()
    table_counts = (
        table_pairs(catalog)
        .join(differing_tables, TABLE_KEY, "left")
        .groupBy("source_db")
        .agg(
            count_if(col("presence") == ONLY_IN_SOURCE).alias(ONLY_IN_SOURCE),
            count_if(col("presence") == ONLY_IN_DEST).alias(ONLY_IN_DEST),
            count_if(is_shared).alias("compared"),
            count_if(is_shared & differs).alias("differing"),
            count_if(is_shared & ~differs).alias("identical"),
        )
    )
    enum_counts = (
        findings.where(is_enum)
        .groupBy("source_db")
        .agg(count("*").alias("enum_differences"))
    )
    difference_cols = (ONLY_IN_SOURCE, ONLY_IN_DEST, "differing", "enum_differences")
    return (
        catalog.tables.select("source_db")
        .distinct()
        .join(table_counts, "source_db", "left")
        .join(enum_counts, "source_db", "left")
        .fillna(0)
        .withColumn(
            "has_differences", any_of(col(name) > 0 for name in difference_cols)
        )
    )


def _compared_pairs(catalog: Catalog, compare_counts: bool) -> DataFrame:
    pairs = table_pairs(catalog)
    zero = lit(0).cast("bigint")
    return (
        pairs
        if compare_counts
        else pairs.withColumns({"source_rows": zero, "dest_rows": zero})
    )


def _column_findings(catalog: Catalog) -> DataFrame:
    source, dest = col(SOURCE), col(DEST)
    differences = {
        MISSING_IN_DEST: source.isNotNull() & dest.isNull(),
        MISSING_IN_SOURCE: dest.isNotNull() & source.isNull(),
        TYPE_MISMATCH: source["data_type"] != dest["data_type"],
        NULLABLE_MISMATCH: source["is_nullable"] != dest["is_nullable"],
    }

    def reported_value(side: Column) -> Column:
        is_nullable_mismatch = col("difference") == NULLABLE_MISMATCH
        return when(is_nullable_mismatch, side["is_nullable"]).otherwise(
            side["data_type"]
        )

    return (
        column_pairs(catalog, "data_type", "is_nullable")
        .where(any_of(differences.values()))
        .withColumn("difference", explode(all_matching_labels(differences)))
        .withColumns(
            {"source_value": reported_value(source), "dest_value": reported_value(dest)}
        )
        .drop(SOURCE, DEST)
    )


def _constraint_findings(catalog: Catalog) -> DataFrame:
    kind = col("constraint_kind")
    is_secondary_index = (kind == INDEX) & ~col("constraint_name").endswith(
        KEY_INDEX_SUFFIX
    )
    return (
        catalog.constraints.where(is_secondary_index | (kind == FOREIGN_KEY))
        .groupBy(*TABLE_KEY, "constraint_kind", "constraint_name")
        .agg((bool_or(is_side(SOURCE)) & ~bool_or(is_side(DEST))).alias("missing"))
        .where("missing")
        .drop("missing")
    )


def _presence(
    in_source: Column, in_dest: Column, in_both_label: str = IN_BOTH
) -> Column:
    return first_matching_label(
        {ONLY_IN_SOURCE: ~in_dest, ONLY_IN_DEST: ~in_source}, in_both_label
    )


def _sorted_list(column: str, condition: Column) -> Column:
    return sort_array(collect_list(when(condition, col(column))))
