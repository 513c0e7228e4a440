"""Language identification with a byte-level convolutional network.

Each text is lowercased and split into overlapping fixed-length windows that cover it in full.
Windows from many texts are batched through the network, and the predicted language is the one with
the highest probability averaged over the text's bytes. Inference is a single pass with no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, when, xxhash64

from evenkeel.llm.batches import Columns, map_slices, column_to_numpy, sanitize_utf8
from evenkeel.llm.byte_network import PADDING, Architecture, ByteNetwork, train_network
from evenkeel.llm.ragged import RaggedArray, ranges
from evenkeel.llm.selection import stratified_sample
from evenkeel.operators.scans import ensure_parallelism

UNDETERMINED = "und"


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A ``network`` and its class labels, ``languages``. Both are unset without training data."""

    shape: Architecture
    languages: tuple[str, ...] = ()
    network: ByteNetwork | None = None


def train_language_model(
    documents: DataFrame,
    *,
    max_documents: int = 8_000,
    windows_per_document: int = 8,
    shape: Architecture = Architecture(),
    seed: int = 0,
) -> LanguageModel:
    """Train on the ``documents`` that have a non-null ``lang`` and at least one letter in ``text``.

    Samples up to ``max_documents`` by ``doc_id``, stratified equally across languages, and takes up
    to ``windows_per_document`` evenly spaced windows from each.
    """
    labelled = documents.select("doc_id", "lang", "text").where(col("lang").isNotNull())
    sampled_ids = stratified_sample(
        labelled.drop("text"), "lang", "doc_id", max_documents, seed
    )
    sample = labelled.join(broadcast(sampled_ids), ["doc_id", "lang"], "left_semi")
    extract_windows = partial(_training_windows, shape, windows_per_document)
    sample = sample.where(_has_letter()).select("lang", sanitize_utf8())
    rows = map_slices(sample, extract_windows, "lang string, window binary")
    # Sort for reproducible training. The limit bounds the sample even if ids are duplicated.
    sort_key = xxhash64("window", "lang")
    rows = rows.orderBy(sort_key).limit(max_documents * windows_per_document).toArrow()
    if not len(rows):
        return LanguageModel(shape)
    languages, labels = np.unique(column_to_numpy(rows, "lang"), return_inverse=True)
    windows = np.frombuffer(
        b"".join(column_to_numpy(rows, "window")), np.uint8
    ).reshape(len(rows), -1)
    return LanguageModel(
        shape, tuple(languages), train_network(windows, labels, shape, seed)
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its probability ``score`` for each row's ``text``.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    is untrained. Ties go to the first language in code point order. Other columns are ignored.
    """
    valid_text = when(_has_letter(), sanitize_utf8()).alias("text")
    texts = ensure_parallelism(
        documents.select(col("doc_id").cast("bigint"), valid_text)
    )
    schema = "doc_id bigint, lang_pred string, score double"
    return map_slices(texts, partial(_predict_batch, model), schema)


def text_windows(texts: pa.Array, shape: Architecture) -> RaggedArray:
    """Split each text into sliding byte windows, aligning the last with the end of the text."""
    text_bytes = RaggedArray.of_texts(pc.utf8_lower(texts))
    last_start = np.maximum(text_bytes.lengths - shape.window, 0)
    counts = np.where(text_bytes.lengths > 0, -(-last_start // shape.stride) + 1, 0)
    window_indices = ranges(np.zeros_like(counts), counts)
    text_index = window_indices.rows
    starts = text_bytes.offsets[text_index] + np.minimum(
        window_indices.values * shape.stride, last_start[text_index]
    )
    padded = np.concatenate(
        (text_bytes.values, np.full(shape.window, PADDING, np.uint8))
    )
    windows = np.lib.stride_tricks.sliding_window_view(padded, shape.window)[starts]
    windows[np.arange(shape.window) >= text_bytes.lengths[text_index, None]] = PADDING
    return window_indices.with_values(windows)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _training_windows(shape: Architecture, most: int, batch: pa.RecordBatch) -> Columns:
    windows = text_windows(batch["text"], shape)
    counts = np.minimum(windows.lengths, most)
    sample_indices = ranges(np.zeros_like(counts), counts)
    text_index = sample_indices.rows
    selected = (
        windows.offsets[text_index]
        + sample_indices.values * windows.lengths[text_index] // counts[text_index]
    )
    return {
        "lang": batch["lang"].take(text_index),
        "window": list(map(bytes, windows.values[selected])),
    }


def _predict_batch(model: LanguageModel, batch: pa.RecordBatch) -> Columns:
    labels = pa.array([UNDETERMINED, *model.languages])
    probs = np.zeros((len(batch), len(labels)))
    if model.network is not None:
        windows = text_windows(batch["text"], model.shape)
        window_probs = windows.with_values(model.network.probabilities(windows.values))
        probs[:, 1:] = (
            window_probs.reduce(np.add, np.float64)
            / np.maximum(window_probs.lengths, 1)[:, None]
        )
    return {
        "doc_id": batch["doc_id"],
        "lang_pred": labels.take(probs.argmax(axis=1)),
        "score": np.minimum(probs.max(axis=1), 1.0),
    }
