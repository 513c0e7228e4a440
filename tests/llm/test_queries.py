"""Tests for the built-in queries and the corpus pipeline on the sample tables."""

import html
import re
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import avg, col, expr, lit, when

import corpus_pipeline
from evenkeel.llm import queries
from evenkeel.queries.dataset import load
from evenkeel.workspace import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import to_multiset, run_sql


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.near_duplicate_documents, queries.NEAR_DUPLICATE_DOCUMENTS_SQL),
        (queries.source_mixture, queries.SOURCE_TARGETS_SQL),
    ],
    ids=["near_duplicates", "mixture"],
)
def test_query_matches_reference_sql(spark, sample_folder, query, statement):
    expected = run_sql(sample_folder, statement)
    assert to_multiset(
        query(spark, sample_folder).select(expected.column_names)
    ) == to_multiset(expected)


def test_page_texts_match_article_elements(spark, sample_folder):
    def extract_article_text(page):
        inner_html = re.search("(?s)<article>(.*?)(</article>|$)", page.html)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = load(spark, sample_folder, "pages").collect()
    result_df = queries.page_texts(spark, sample_folder).select("page_id", "text")
    assert to_multiset(result_df) == to_multiset(
        (page.page_id, extract_article_text(page)) for page in pages
    )


@pytest.mark.parametrize(
    "query, truth, agreement, least",
    [
        (queries.document_languages, "documents", "lang = lang_pred", 0.98),
        (queries.document_toxicity, "labels", "toxic = predicted", 0.92),
    ],
)
def test_held_out_accuracy(spark, sample_folder, query, truth, agreement, least):
    joined_df = query(spark, sample_folder).join(
        load(spark, sample_folder, truth), "doc_id"
    )
    assert (
        joined_df.where("held_out").agg(avg(expr(agreement).cast("int"))).first()[0]
        >= least
    )


def test_each_stage_processes_previous_stage_output(
    spark, sample_folder, tokenizer_folder
):
    input_df = load(spark, sample_folder, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    rows = input_df.collect()
    docs_df = documents(
        spark, [*rows, *rows[:9], *enumerate(EDGE_CASE_TEXTS, 10**6), (None, None)]
    )
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == documents(spark, []).columns
        docs_df = materialize(stage(spark, docs_df, sample_folder), name)
        ids_by_stage[name] = to_multiset(docs_df.where("doc_id < 1e6").select("doc_id"))

    labels = load(spark, sample_folder, "labels").collect()
    assert sum(
        ((r.doc_id,) in ids_by_stage["quality"]) != r.quality for r in labels
    ) <= 0.01 * len(labels)
    texts = {(row.doc_id,): row.text for row in rows}
    deduplicated_texts = [texts[key] for key in ids_by_stage["near_dedup"].elements()]
    assert (
        len(set(deduplicated_texts))
        == len(deduplicated_texts)
        > 0.95 * len({texts[key] for key in ids_by_stage["quality"]})
    )
    benchmark = load(spark, sample_folder, "benchmark").collect()
    benchmark_texts = [" ".join(row.text.split()) for row in benchmark]
    contaminated_ids = {
        key
        for key, text in texts.items()
        if any(item in " ".join(text.split()) for item in benchmark_texts)
    }
    assert (
        contaminated_ids
        and set(ids_by_stage["decontamination"])
        == set(ids_by_stage["near_dedup"]) - contaminated_ids
    )
    assert set(ids_by_stage["mixing"]) <= set(ids_by_stage["decontamination"])
    assert (
        set(ids_by_stage["mixing"].values()) == {1, 2}
        and ids_by_stage["token_ids"] == ids_by_stage["mixing"]
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.page_texts,
        queries.benchmark_contamination,
        queries.document_toxicity,
        queries.document_languages,
        queries.token_checksums,
    ],
)
def test_handles_invalid_utf8_and_files_with_only_null_text(
    spark, tokenizer_folder, tmp_path, query
):
    # Synthetic text with deliberately invalid UTF-8.
    text = when(
        col("id") == 1, lit(b"one two thr\xc3 four \xff five\xe2\x82").cast("string")
    )
    columns = dict.fromkeys(("doc_id", "page_id", "item_id", "toxic"), col("id"))
    columns |= {"text": text, "html": text, "lang": lit("en"), "url": lit("")}
    df = spark.range(2, numPartitions=2).withColumns(columns)
    df.write.parquet(str(tmp_path / "documents.parquet"))
    for table in ("pages", "benchmark", "labels"):
        shutil.copytree(tmp_path / "documents.parquet", tmp_path / f"{table}.parquet")
    assert len(query(spark, str(tmp_path)).collect()) == 2


def test_pipeline_handles_empty_corpus(
    spark, sample_folder, tokenizer_folder, tmp_path
):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels.parquet", "benchmark.parquet"):
        shutil.copy(Path(sample_folder) / name, tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
