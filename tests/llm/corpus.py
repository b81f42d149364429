"""Small test corpora. All texts are synthetic, including the deliberate edge cases."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from shoptrail.llm.blocks import TextBlock

SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wé zö".split()

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "size shared prefix group label score count n_tokens bucket lane shard row kept".split()


def prose(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, where shorter words repeat more often."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 8 + [", ", ".\n"]) for word in words
    ).rstrip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "Twice the same",
    "Twice the same",
    "  leading and   trailing  ",
    "Ünï café ́ ΟΔΟΣ 漢字かな 🎁 nbsp line \x00 \x1c ▁mark <|endoftext|> it's",
    "a" * 3000,
    prose(0, 30_000),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create ``doc_id, text, n_chars`` plus ``CONFLICTING_COLUMNS``, in up to three partitions."""
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    docs = spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    return docs.withColumns({"n_chars": length("text").cast("long"), **extra_columns})


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """The odd texts under scattered ids, with a repeated row and a row without an id."""
    rows = [((-1) ** i * 97**i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        (5, "a repeated row"),
        (5, "a repeated row"),
        (None, "a row without an id"),
    ]


def make_text_block(texts: Iterable[str | None]) -> TextBlock:
    """Build the ``TextBlock`` that a task would receive for ``texts``."""
    return TextBlock.of(pa.array(list(texts), pa.string()))
