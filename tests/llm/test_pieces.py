"""Tests that n-best segmentations match an exhaustive search and decode to the original text."""

import random

import pytest
import sentencepiece
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, size

from shoptrail.llm import pieces
from shoptrail.llm.corpus_queries import PIECE_VOCABULARY, piece_segmentations
from shoptrail.llm.piece_lattice import UNITS_PER_NAT, PieceVocabulary
from shoptrail.llm.token_ids import tokenizer_file
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import documents, edge_case_rows


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary.load(tokenizer_file(PIECE_VOCABULARY))


@pytest.fixture(scope="module")
def model():
    return sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_file(PIECE_VOCABULARY))
    )


def n_best_costs(text, model, vocabulary, n_best):
    """Return the ``n_best`` lowest segmentation costs, using dynamic programming over prefixes."""
    text = f" {text}".replace(" ", "▁")
    costs = [[0]]
    for end in range(1, len(text) + 1):
        candidates = []
        for start in range(end):
            piece_id = model.piece_to_id(text[start:end])
            if piece_id != model.unk_id() or start == end - 1:
                edge = (
                    piece_id
                    if piece_id != model.unk_id()
                    else -len(text[start].encode())
                )
                candidates += [cost + vocabulary.costs[edge] for cost in costs[start]]
        costs.append(sorted(candidates)[:n_best])
    return costs[-1]


def test_n_best_segmentations_are_optimal_distinct_and_sorted(spark, vocabulary, model):
    rng = random.Random(0)
    fragments = [
        "the",
        "inter",
        "nation",
        "al",
        "a",
        "a",
        " ",
        " ",
        "   ",
        "\n",
        "...",
        "é",
        "漢",
        "𓀀",
    ]
    texts = [
        "a",
        "the the the the",
        *("".join(rng.choices(fragments, k=n % 12 + 1)) for n in range(150)),
    ]
    encoded = pieces.encode_n_best(
        documents(spark, enumerate(texts)), vocabulary, n_best=6
    )
    paths = pieces.expand_segmentations(encoded).orderBy("doc_id", "rank").collect()

    for doc_id, text in enumerate(texts):
        doc_paths = [path for path in paths if path.doc_id == doc_id]
        costs = [round(-path.score * UNITS_PER_NAT) for path in doc_paths]
        assert costs == n_best_costs(text, model, vocabulary, 6)
        assert len({tuple(path.piece_ids) for path in doc_paths}) == len(doc_paths)
        for path in doc_paths:
            assert model.decode(path.piece_ids) == text
            if not any(map(model.is_byte, path.piece_ids)):
                assert vocabulary.costs[path.piece_ids].sum() == round(
                    -path.score * UNITS_PER_NAT
                )


def test_edge_case_segmentations_round_trip(spark, vocabulary):
    docs = documents(spark, edge_case_rows())
    encoded = pieces.encode_n_best(docs, vocabulary)
    assert [row.round_trips for row in encoded.collect()] == [True] * len(
        edge_case_rows()
    )
    assert encoded.first()[1:4] == ([], 0.0, [])
    decoded = pieces.expand_segmentations(encoded).select(
        "doc_id", pieces.decode("piece_ids", vocabulary)
    )
    assert set(to_sorted_tuples(decoded)) == {
        (doc_id, text or "") for doc_id, text in edge_case_rows()
    }
    assert pieces.encode_n_best(documents(spark, []), vocabulary).collect() == []


def test_decode_matches_sentencepiece_and_handles_invalid_ids(spark, vocabulary, model):
    unk_text = model.decode([0]).removeprefix(" ")
    valid_ids = model.encode("  Größe 𓀀\n1", add_bos=True)
    id_lists = [
        valid_ids,
        None,
        [],
        [None],
        [10**6],
        [-1],
        [model.piece_to_id("<0xFF>")],
    ]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>").coalesce(
        1
    )
    decoded = [row[0] for row in df.select(pieces.decode("ids", vocabulary)).collect()]
    assert decoded == [
        model.decode(valid_ids),
        "",
        "",
        unk_text,
        unk_text,
        unk_text,
        "�",
    ]


def test_all_dataset_documents_round_trip(spark, small_shop):
    encoded = piece_segmentations(spark, small_shop)
    assert encoded.agg(
        count_if("round_trips"), F.max(size("alternatives"))
    ).first() == (200, 3)
