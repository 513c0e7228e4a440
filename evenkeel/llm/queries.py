"""Queries that run each training-data operator on a full table, as ``query(spark, folder)``.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html), ``conversations``
(conv_id, turn, role, text) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``.

Each ``_SQL`` constant is a DuckDB reference query for the parts of the preceding result that can
be expressed in SQL.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from evenkeel.llm import chat, mixing
from evenkeel.llm.decontamination import detect_contamination
from evenkeel.llm.embedding_dedup import LatticeSearch, find_near_duplicate_vectors
from evenkeel.llm.language import identify_language, train_language_model
from evenkeel.llm.main_text import extract_main_text
from evenkeel.llm.minhash import TensoredMinHash, find_near_duplicate_groups
from evenkeel.llm.quality import score_quality
from evenkeel.llm.token_files import TokenFiles, write_token_files
from evenkeel.llm.toxicity import score_toxicity, train_toxicity
from evenkeel.queries.dataset import load
from evenkeel.workspace import new_scratch_path

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MAX_EPOCHS = 2
TOXICITY_THRESHOLD = 0.3
TOKENIZER_FILE, END_ID = "byte_bpe_50k.json", 2


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with co-trained text and metadata classifiers."""
    return score_quality(
        load(spark, folder, "documents"), load(spark, folder, "labels")
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text turns as conversations and compute counts and digests for each one."""
    return chat.conversation_digests(
        chat.format_conversations(chat.with_text_parts(turns))
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(load(spark, folder, "pages"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    return detect_contamination(
        load(spark, folder, "documents"), load(spark, folder, "benchmark")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.85 on three-word shingles."""
    minhash = TensoredMinHash(shingle_words=3, similarity=0.85)
    return find_near_duplicate_groups(load(spark, folder, "documents"), minhash)


NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(words) - 1, 2)),
        lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2]))) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
),
links AS (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY 1, 2
    ) JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n + y.n - shared)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY 1, 2
"""


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    documents = load(spark, folder, "documents")
    labels = load(spark, folder, "labels")
    scores = score_toxicity(
        documents, train_toxicity(documents, labels.where(~_is_held_out()))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out(), "score", predicted, "matches")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to the standard mixture."""
    sizes = mixing.compute_document_sizes(load(spark, folder, "documents"))
    return standard_mixture(sizes).report(sizes)


def standard_mixture(sizes: DataFrame) -> mixing.Mixture:
    """Plan a mixture 1.5 times the corpus size, with source weights 3, 1, 2 and up to 2 epochs."""
    weights = mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    return mixing.plan_mixture(sizes, weights, scale=MIX_SCALE, max_epochs=MAX_EPOCHS)


SOURCE_TARGETS_SQL = r"""
WITH sizes AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sizes GROUP BY source
),
levels AS (
    SELECT (1.5 * sum(source_size) OVER () - 2 * (sum(source_size) OVER fill - source_size))
        / (sum(weight) OVER () - sum(weight) OVER fill + weight) AS level
    FROM sources WINDOW fill AS (ORDER BY source_size / weight, source)
)
SELECT doc_id, size, source_size,
    least(2 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
"""


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = load(spark, folder, "documents")
    predicted = identify_language(
        documents, train_language_model(documents.where(~_is_held_out()))
    )
    return predicted.select("doc_id", _is_held_out(), "lang_pred", "score")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find each vector's near-duplicate links and group at a cosine similarity threshold of 0.9."""
    return find_near_duplicate_vectors(
        load(spark, folder, "embeddings"), LatticeSearch(cosine=0.9)
    )


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus to token files and return each document's position, length and checksum."""
    return standard_token_files(load(spark, folder, "documents")).checksums()


def standard_token_files(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> TokenFiles:
    """Write byte-level BPE token ids to the workspace.

    The vocabulary is read from the local ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    vocab_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    output_path = new_scratch_path(documents.sparkSession, "tokens")
    return write_token_files(
        documents, output_path, f"file:{os.path.abspath(vocab_path)}", END_ID
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4 == 2).alias("held_out")
