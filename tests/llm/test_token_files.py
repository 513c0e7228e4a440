"""Tests that token files, read with Spark and PyArrow, match full-text tokenization."""

import random
import struct
import zlib
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from evenkeel.llm.token_files import OrcLayout, write_token_files
from evenkeel.llm.tokenizing import Encoder
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words
from tests.support import to_multiset, get_plan_text

EOS_TOKEN_ID = 2
TEXT_FRAGMENTS = [
    *"  \n\t\x0b\x1c\x85 　.,!?)('é漢\U0001f600́\x007",
    "the",
    "word",
    "'s",
    "'ll",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|", "\r\n", "..."]


@pytest.fixture(scope="module")
def vocabulary(tokenizer_folder):
    return Path(tokenizer_folder) / "byte_bpe_50k.json"


@pytest.mark.parametrize(
    "name, special_as_text, slots",
    [
        ("byte_bpe_50k.json", False, 2**16),
        ("byte_bpe_50k.json", True, 7),
        ("word_bpe_49k.json", False, 7),
    ],
)
def test_token_ids_match_full_text_tokenization(
    vocabulary, name, special_as_text, slots
):
    rng = random.Random(0)
    tokenizer_json = vocabulary.with_name(name).read_text()
    encoder = Encoder(tokenizer_json, special_as_text, slots)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = special_as_text
    batches = [[], [None], EDGE_CASE_TEXTS]
    batches += [
        ["".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(3000)]
    ] * 2
    for texts in batches:
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))
        ] == expected


def test_rows_round_trip_in_doc_id_order(either_spark, vocabulary, tmp_path):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(str(vocabulary))
    texts = [
        " ".join(random_words(rng, size)) for size in (*range(200), 90_000)
    ] + EDGE_CASE_TEXTS
    rows = list(zip(sorted(rng.sample(range(-(2**60), 2**60), len(texts))), texts))
    rows = [(None, "no id"), *rows[:6], *rows[5:]]
    df = documents(either_spark, rng.sample(rows, len(rows)))
    files = write_token_files(df, str(tmp_path), str(vocabulary), EOS_TOKEN_ID)

    token_stream, expected = [], []
    for doc_id, text in rows:
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            EOS_TOKEN_ID,
        ]
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        expected.append((doc_id, len(token_stream), len(ids), checksum))
        token_stream += ids
    assert to_multiset(files.checksums()) == to_multiset(expected)
    shards = [orc.read_table(path) for path in sorted(tmp_path.glob("tokens/*.orc"))]
    assert len(shards) > 1
    assert (
        pa.concat_tables(shards)["token_ids"].combine_chunks().flatten().to_pylist()
        == token_stream
    )


def test_stripes_are_read_in_parallel_and_pruned_by_bloom_filters(
    spark, vocabulary, tmp_path
):
    df = spark.range(0, 200_000, 2).selectExpr(
        "id AS doc_id", "md5(string(id)) AS text"
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2**17)
    files = write_token_files(
        df,
        str(tmp_path),
        str(vocabulary),
        EOS_TOKEN_ID,
        layout=OrcLayout(stripe_bytes=2**16),
    )
    paths = sorted(tmp_path.glob("tokens/*.orc"))
    orc_file = orc.ORCFile(paths[0])
    assert orc_file.nstripes > 1 and orc_file.row_index_stride == 1000
    partition_ids_df = session.read.orc(str(paths[0])).selectExpr(
        "spark_partition_id()"
    )
    assert len(to_multiset(partition_ids_df)) > 1

    lookup_df = files.lookup([4, 5, 199_998])
    assert sorted(row.doc_id for row in lookup_df.collect()) == [4, 199_998]
    assert "PushedFilters: [In(doc_id" in get_plan_text(lookup_df)
    # These IDs fall within the min/max ranges of many row groups, so only Bloom filters can prune them.
    missing_ids_df = files.tokens().where(
        "doc_id IN (1001, 20001, 50001, 90001, 130001, 170001)"
    )
    assert missing_ids_df.collect() == []
    scan = missing_ids_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 2000


def test_writes_empty_corpus_and_rejects_existing_output_path(
    spark, vocabulary, tmp_path
):
    args = documents(spark, []), str(tmp_path), str(vocabulary), EOS_TOKEN_ID
    assert write_token_files(*args).checksums().collect() == []
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_token_files(*args)


def test_duplicate_rows_are_distributed_across_shards(spark, vocabulary, tmp_path):
    duplicates_df = spark.range(800, numPartitions=8).selectExpr(
        "7 AS doc_id", "'a a' AS text"
    )
    layout = OrcLayout(shard_bytes=500)
    files = write_token_files(
        duplicates_df,
        str(tmp_path / "ids"),
        str(vocabulary),
        EOS_TOKEN_ID,
        layout=layout,
    )
    assert max(row.documents for row in files.shards().collect()) <= 200
    assert to_multiset(files.read().select("start")) == to_multiset(
        zip(range(0, 2400, 3))
    )
