"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, mix and tokenize documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``labels``
and ``benchmark``. Every stage except the last returns rows of ``docs`` with all columns preserved,
including extra ones. All stages accept empty input and treat nulls in ``lang``, ``source`` or
``n_chars`` as regular values. Rows with a null ``doc_id`` go through the same filters as other rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from evenkeel.llm.decontamination import drop_contaminated
from evenkeel.llm.minhash import drop_near_duplicates
from evenkeel.llm.mixing import compute_document_sizes
from evenkeel.llm.quality import drop_low_quality
from evenkeel.llm.queries import standard_mixture, standard_token_files
from evenkeel.queries.dataset import load
from evenkeel.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the co-trained classifier, including null or wordless texts."""
    return drop_low_quality(docs, load(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the standard mixture."""
    return standard_mixture(compute_document_sizes(docs)).sample(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row's token ids and return its location and checksum in the files at ``path``."""
    token_files = standard_token_files(docs)
    return token_files.checksums().withColumn("path", lit(token_files.path))


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
