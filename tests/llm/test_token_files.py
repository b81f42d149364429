"""Tests that token files store the exact tokenizer output in order and support data skipping."""

import itertools
import struct
import zlib

import pytest
from pyarrow import orc
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from shoptrail import settings
from shoptrail.llm.corpus_queries import WORD_VOCABULARY, token_file_index
from shoptrail.llm.token_files import OrcLayout, TokenFiles
from shoptrail.llm.token_ids import count_tokens, tokenizer_file
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import documents, edge_case_rows, prose


def encode_in_order(rows, vocabulary):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(vocabulary)))
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    return [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in sorted_rows
    ]


@pytest.fixture
def files(spark, tmp_path):
    return TokenFiles(spark, str(tmp_path / "tokens"))


@pytest.mark.parametrize("vocabulary", [WORD_VOCABULARY, "byte_bpe_50k.json"])
def test_pyarrow_reads_back_token_ids_in_order(spark, tmp_path, files, vocabulary):
    docs = documents(spark, edge_case_rows())
    expected = encode_in_order(edge_case_rows(), vocabulary)
    files.write(docs, tokenizer_file(vocabulary), end_id=1)

    stored_rows = [
        row
        for file in sorted(tmp_path.glob("tokens/*.orc"))
        for row in orc.read_table(file).to_pylist()
    ]
    assert [(row["doc_id"], row["token_ids"]) for row in stored_rows] == expected
    starts = itertools.accumulate((len(ids) for _, ids in expected), initial=0)
    expected_index = [
        (doc_id, start, len(ids)) for (doc_id, ids), start in zip(expected, starts)
    ]
    assert files.index().orderBy("start").collect() == expected_index
    counts = count_tokens(docs, tokenizer_file(vocabulary))
    assert to_sorted_tuples(counts) == to_sorted_tuples(files.index().drop("start"))


def test_dataset_index_checksums_match_token_ids(spark, small_shop):
    rows = (
        spark.read.parquet(f"{small_shop}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for doc_id, ids in encode_in_order(rows, WORD_VOCABULARY)
    ]
    assert (
        to_sorted_tuples(token_file_index(spark, small_shop).drop("start")) == expected
    )


def count_scanned_rows(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_stripes_are_read_in_parallel_and_lookups_skip_row_groups(
    spark, tmp_path, files
):
    docs = documents(spark, [(2 * i, prose(i, 100)) for i in range(6000)])
    with settings.overridden(spark, {settings.SHUFFLE_PARTITIONS: "1"}):
        files.write(
            docs, tokenizer_file(WORD_VOCABULARY), 1, OrcLayout(stripe_bytes=1 << 16)
        )
    (file,) = tmp_path.glob("tokens/*.orc")
    assert orc.ORCFile(file).nstripes > 2
    assert orc.ORCFile(file).file_version == "0.12"

    with settings.overridden(spark, {"spark.sql.files.maxPartitionBytes": "256k"}):
        assert files.read().select(spark_partition_id()).distinct().count() > 2
    assert [row.doc_id for row in files.lookup([4242]).collect()] == [4242]
    assert 0 < count_scanned_rows(files.lookup([4242])) <= 1000
    # Odd ids are absent but within a row group's min/max range, so only the Bloom filter can
    # rule them out.
    assert count_scanned_rows(files.lookup([4243])) == 0


def test_empty_input_produces_empty_index(spark, files):
    files.write(documents(spark, []), tokenizer_file(WORD_VOCABULARY), end_id=1)
    assert files.index().collect() == []
