"""Test that each pipeline stage's output feeds the next. The email address is synthetic."""

import pytest

import corpus_pipeline
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import documents, edge_case_rows, prose

CLEAN_DOCS = {1000 + seed: prose(seed + 1, 150) for seed in range(80)}
LOW_QUALITY_DOCS = {
    2000 + seed: prose(seed + 500, 150).upper().replace(" ", "!!! ")
    for seed in range(40)
}
DUPLICATE_DOCS = {3000: CLEAN_DOCS[1003], 3001: CLEAN_DOCS[1004] + " ba"}
PII_DOCS = {4000: f"{prose(900, 150)} ada@example.org {prose(901, 50)}"}


@pytest.fixture
def write_folder(spark, tmp_path):
    def write(doc_rows, label_rows):
        documents(spark, doc_rows).write.parquet(str(tmp_path / "documents.parquet"))
        labels = spark.createDataFrame(label_rows, "doc_id long, quality int")
        labels.write.parquet(str(tmp_path / "labels.parquet"))
        return str(tmp_path)

    return write


def test_pipeline_filters_deduplicates_redacts_and_packs(spark, write_folder):
    label_rows = [
        (doc_id, int(doc_id in CLEAN_DOCS))
        for doc_id in [*CLEAN_DOCS, *LOW_QUALITY_DOCS]
        if doc_id % 4
    ]
    duplicate_rows = [(1000, CLEAN_DOCS[1000]), (None, CLEAN_DOCS[1001])]
    data_dir = write_folder(
        [
            *(CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | PII_DOCS).items(),
            *duplicate_rows,
            *edge_case_rows(),
        ],
        label_rows,
    )
    corpus_pipeline.main([f"--data={data_dir}", f"--out={data_dir}"])
    table_names = ["documents.parquet", *dict(corpus_pipeline.STAGES)]
    tables = [spark.read.parquet(f"{data_dir}/{name}") for name in table_names]
    assert (
        corpus_pipeline.run(spark, data_dir, data_dir).inputFiles()
        == tables[-1].inputFiles()
    )
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])

    filtered, deduplicated, redacted = (
        to_sorted_tuples(
            table.filter("doc_id BETWEEN 1000 AND 4000").select("doc_id", "text")
        )
        for table in tables[1:4]
    )
    assert filtered == sorted(
        [*(CLEAN_DOCS | DUPLICATE_DOCS | PII_DOCS).items(), duplicate_rows[0]]
    )
    assert deduplicated == sorted((CLEAN_DOCS | PII_DOCS).items())
    assert redacted == [
        *CLEAN_DOCS.items(),
        (4000, PII_DOCS[4000].replace("ada@example.org", "<EMAIL>")),
    ]
    assert tables[3].filter("NOT n_chars <=> length(text)").isEmpty()
    assert to_sorted_tuples(tables[4].select("doc_id").distinct()) == to_sorted_tuples(
        tables[3].select("doc_id")
    )


def test_empty_corpus_produces_no_batches(spark, write_folder):
    assert corpus_pipeline.run(spark, write_folder([], [])).collect() == []
