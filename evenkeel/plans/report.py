"""Export a ledger as JSON or CSV reports for users and downstream tools."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from evenkeel.history import summaries
from evenkeel.operators.frames import union_all
from evenkeel.sources.text import read_text, write_text
from evenkeel.threads import run_in_parallel

_NAMESPACE_COLUMN = "target_schema"
_TOTAL_COLUMNS = ("attempts", "completed", "total_rows")


def export_reports(
    ledger: DataFrame, folder: str, text_format: str = "json"
) -> dict[str, DataFrame]:
    """Write three JSON or CSV reports under ``folder``, then read them back and return them.

    ``history`` has every attempt, ``summary`` has one record per target namespace (or a single
    all-zero record for an empty ledger), and ``by_table`` has one per namespace and table.
    """
    spark = ledger.sparkSession
    summary = summaries.summary(ledger, _NAMESPACE_COLUMN)
    if ledger.isEmpty():
        summary = summary.unionByName(
            summaries.summary(ledger), allowMissingColumns=True
        )
    reports = {
        "history": ledger,
        "summary": summary,
        "by_table": summaries.totals_by(ledger, _NAMESPACE_COLUMN, "table_name"),
    }

    def export(name: str) -> DataFrame:
        write_text(reports[name], f"{folder}/{name}", text_format)
        return read_text(spark, f"{folder}/{name}", reports[name].schema, text_format)

    return dict(zip(reports, run_in_parallel(spark, export, reports)))


def report_totals(reports: dict[str, DataFrame]) -> DataFrame:
    """Return ``records`` and totals per report and namespace. Totals must match across reports."""

    def compute_totals(name: str) -> DataFrame:
        sums = [F.sum(column).alias(column) for column in _TOTAL_COLUMNS]
        measures = summaries.outcome_totals() if name == "history" else sums
        totals_df = (
            reports[name]
            .groupBy(_NAMESPACE_COLUMN)
            .agg(count("*").alias("records"), *measures)
        )
        return totals_df.select(
            lit(name).alias("report"), _NAMESPACE_COLUMN, "records", *_TOTAL_COLUMNS
        )

    return union_all(map(compute_totals, reports))
