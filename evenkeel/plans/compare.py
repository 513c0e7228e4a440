"""Compare sources with their targets and report the differences without modifying either side."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, size, when

from evenkeel.catalog import diff
from evenkeel.catalog.snapshot import Catalog
from evenkeel.catalog.store_enums import StoreEnums
from evenkeel.functions.columns import any_of, coalesce_zero
from evenkeel.operators.frames import DEST, local_frame, is_side
from evenkeel.sources.base import Source
from evenkeel.workspace import save


@dataclass(frozen=True)
class Comparison:
    """The saved ``findings`` and their ``summary``, which has one row per database."""

    findings: DataFrame
    summary: DataFrame

    @property
    def has_differences(self) -> bool:
        return not self.findings.isEmpty()


def compare_catalogs(
    catalog: Catalog, output_dir: str, *, compare_counts: bool = True
) -> Comparison:
    """Report every difference in tables, columns, constraints, row counts and enums."""
    findings_df = save(
        diff.collect_findings(catalog, compare_counts=compare_counts),
        f"{output_dir}/findings",
    )
    summary_df = save(
        diff.summarize_findings(catalog, findings_df), f"{output_dir}/summary"
    )
    return Comparison(findings_df, summary_df)


def compare_stores(
    source: Source, target: Source, report_path: str, *, count_rows: bool = True
) -> DataFrame:
    """Compare two live namespaces by column names, type names and exact row counts.

    Writes and returns one row per table on either side. Its ``status`` is ``identical``,
    ``row_count_diff``, ``schema_diff``, ``only_in_source`` or ``only_in_dest``. If
    ``count_rows`` is false, no table is scanned and both counts are 0.
    """
    diff_cols = (diff.MISSING_IN_DEST, diff.MISSING_IN_SOURCE, diff.TYPE_MISMATCH)
    diff_status = diff.classify_table_status(
        any_of(size(name) > 0 for name in diff_cols)
    )
    status = when(col("presence") == diff.IN_BOTH, diff_status).otherwise(
        col("presence")
    )
    tables_df = diff.with_column_changes(
        Catalog.of_stores(source, target, count_rows=count_rows)
    )
    report_df = tables_df.select(
        "table_name", "source_rows", "dest_rows", *diff_cols, status.alias("status")
    )
    return save(report_df, report_path)


def compare_store_enums(source: Source, target: Source, output_dir: str) -> DataFrame:
    """Compare the enums of two live namespaces by name, including shared and unused ones.

    Writes a ``snapshot`` and the returned ``report`` to a new directory. For each ``enum_name``,
    the report lists the columns it is ``used_by``, its ``difference``, the labels
    ``missing_in_dest`` and ``extra_in_dest``, and ``affected_rows``, the number of source rows
    with a missing label.
    """
    catalog = Catalog.of_stores(source, target, count_rows=False).write(
        f"{output_dir}/snapshot"
    )
    source_enums = StoreEnums(source)
    dest_enums = StoreEnums(target)
    dest_labels_df = catalog.enums.where(is_side(DEST))
    affected_df = (
        source_enums.usage()
        .withColumn("enum_label", explode("labels"))
        .join(dest_labels_df, ["enum_name", "enum_label"], "left_anti")
        .dropDuplicates(["enum_name", "labels"])
        .groupBy("enum_name")
        .agg(F.sum("rows").alias("affected_rows"))
    )
    label_status = when(col("difference").isNull(), "identical").otherwise(
        "labels_differ"
    )
    report_df = (
        _compare_enum_presence(source_enums, dest_enums)
        .join(diff.enum_differences(catalog), "enum_name", "left")
        .join(affected_df, "enum_name", "left")
        .select(
            "enum_name",
            "used_by",
            coalesce("presence", label_status).alias("difference"),
            *(
                coalesce(c, array()).alias(c)
                for c in ("missing_in_dest", "extra_in_dest")
            ),
            coalesce_zero("affected_rows").alias("affected_rows"),
        )
    )
    return save(report_df, f"{output_dir}/report")


def _compare_enum_presence(
    source_enums: StoreEnums, dest_enums: StoreEnums
) -> DataFrame:
    """List every declared enum, even if empty, with its ``presence`` (null if on both sides)."""
    source_names, dest_names = (
        {*side.store.enums(), *(enum for enum, _ in side.columns)}
        for side in (source_enums, dest_enums)
    )
    used_by = {enum: set() for enum in source_names | dest_names}
    for (enum, table), columns in (
        *source_enums.columns.items(),
        *dest_enums.columns.items(),
    ):
        used_by[enum].update(f"{table}.{column}" for column in columns)
    presence = dict.fromkeys(source_names - dest_names, diff.ONLY_IN_SOURCE)
    presence |= dict.fromkeys(dest_names - source_names, diff.ONLY_IN_DEST)
    records = [
        {"enum_name": enum, "used_by": sorted(columns), "presence": presence.get(enum)}
        for enum, columns in used_by.items()
    ]
    schema = "enum_name string, used_by array<string>, presence string"
    return local_frame(source_enums.store.spark, records, schema)
