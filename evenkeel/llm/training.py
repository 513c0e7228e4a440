"""Build size-limited samples of labelled documents for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

from evenkeel.llm.selection import sample_ids


def clean_labels(
    labels: DataFrame, label_column: str, documents: DataFrame
) -> DataFrame:
    """Return ``doc_id`` and ``label`` for the ``documents`` consistently labelled 0 or 1."""
    label = col(label_column).cast("int")
    return (
        labels.where(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("other"))
        .where(col("label") == col("other"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .drop("other")
    )


def sample_labelled_rows(
    df: DataFrame, labels: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Sample up to ``sample_size`` rows of ``df``, one per ``doc_id``, each with its ``label``.

    The sample is drawn from the materialized output of ``clean_labels`` and broadcast, so only the
    sampled rows are shuffled. Duplicate ids are resolved by keeping the row that sorts first.
    """
    sampled_df = df.join(
        broadcast(sample_ids(labels, "doc_id", sample_size, seed)), "doc_id"
    )
    return (
        sampled_df.groupBy("doc_id")
        .agg(F.min(struct("*")).alias("row"))
        .select("row.*")
    )
