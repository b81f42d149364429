"""Tests the quality classifier: exact word vectors, held-out accuracy and calibration."""

import re
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from shoptrail.llm import blocks, quality
from shoptrail.llm.corpus_queries import quality_scores, read_table
from shoptrail.llm.random_indexing import RandomIndexingConfig, learn_word_vectors
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import make_text_block, documents, edge_case_rows, prose

SMALL_INDEXING = RandomIndexingConfig(slots=512, dimensions=16)
FAST_TRAINING = quality.QualityTrainingConfig(steps=200)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def test_word_vectors_sum_context_index_vectors_within_each_document(spark):
    texts = [prose(1, 40), "alone", None, "so?! so", prose(2, 30)]
    expected = np.zeros((512, 16))
    for text in filter(None, texts):
        hashes = make_text_block(re.findall(r"\w+|[^\w\s]+", text)).token_hashes(
            blocks.WHOLE_WORDS
        )[0]
        slots = SMALL_INDEXING.slots_of(hashes)
        index_vectors = np.zeros((len(hashes), 16))
        for sign in (-1, 1, -1, 1):
            hashes = blocks.splitmix64(hashes)
            index_vectors[np.arange(len(hashes)), hashes % 16] += sign
        for i, slot in enumerate(slots):
            expected[slot] += (
                index_vectors[max(i - 2, 0) : i + 3].sum(axis=0) - index_vectors[i]
            )
    expected /= np.maximum(np.linalg.norm(expected, axis=1, keepdims=True), 1)
    assert np.allclose(
        learn_word_vectors(documents(spark, enumerate(texts)), SMALL_INDEXING).vectors,
        expected,
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    outcomes = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert quality.fit_temperature(3 * logits, outcomes) == pytest.approx(3, rel=0.1)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_shop, tmp_path
):
    labels_df = read_table(spark, medium_shop, "labels")
    scores_df = quality_scores(spark, medium_shop)
    held_out = scores_df.join(labels_df, "doc_id").where("held_out").toPandas()
    assert all(zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in held_out.doc_id)
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9
    assert (
        (held_out.score - held_out.quality) ** 2
    ).mean() < 0.25 * held_out.quality.var()

    is_held_out = col("doc_id").isin(held_out.doc_id.tolist())
    flipped_label = when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_shop}/documents.parquet")
    assert to_sorted_tuples(quality_scores(spark, str(tmp_path))) == to_sorted_tuples(
        scores_df
    )


def test_scoring_handles_edge_case_rows_and_labels(spark):
    train_rows = [
        (100 + n, prose(n, 50).replace(" ", " " if n % 2 else "!!! "))
        for n in range(60)
    ]
    label_rows = [(doc_id, doc_id % 2) for doc_id, _ in train_rows] + [
        (5, 1),
        (5, 1),
        (None, 0),
        (1, None),
        (7, 2),
    ]
    docs = documents(spark, train_rows + edge_case_rows())
    model = quality.fit_quality_model(
        docs, labels(spark, label_rows), SMALL_INDEXING, FAST_TRAINING
    )

    scored = docs.select("text", model.score()).collect()
    assert len(scored) == docs.count() and len(set(scored)) == len(dict(scored))
    assert all(
        (score > 0) == bool(text and text.strip()) and score <= 1
        for text, score in scored[60:]
    )
    assert [score > 0.5 for _, score in scored[:60]] == [n % 2 == 1 for n in range(60)]


@pytest.mark.parametrize(
    "rows, marks, score",
    [([], [], 0.5), ([(1, "a b"), (2, "c")], [(1, 1), (2, 1)], 0.75)],
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, rows, marks, score
):
    model = quality.fit_quality_model(
        documents(spark, rows), labels(spark, marks), SMALL_INDEXING, FAST_TRAINING
    )
    assert to_sorted_tuples(
        documents(spark, [(9, "new words")]).select(model.score())
    ) == [(score,)]
    assert documents(spark, []).select(model.score()).collect() == []
