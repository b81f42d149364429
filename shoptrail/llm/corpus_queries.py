"""Queries that run the corpus operators with production settings on tables in a data directory."""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from shoptrail import scratch
from shoptrail.llm import blocks, jaccard_join, length_buckets, pieces, pii
from shoptrail.llm.neighbours import VectorIndex
from shoptrail.llm.piece_lattice import PieceVocabulary
from shoptrail.llm.pii_patterns import PATTERN_KINDS
from shoptrail.llm.pseudo_likelihood import fit_language_model
from shoptrail.llm.quality import QualityModel, fit_quality_model
from shoptrail.llm.token_files import TokenFiles
from shoptrail.llm.token_ids import encode_documents, tokenizer_file

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_OF_DOCUMENT = 1

# Set below 0.5 because dropping a good document costs more than keeping a poor one.
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and Jaccard similarity >= 0.8."""
    return jaccard_join.near_duplicate_classes(read_table(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality classifier on ``docs``, excluding labels in the 20% holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_quality_model(
        docs, labels.select("doc_id", col("quality").alias("label"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of high quality, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    score = quality_model(spark, docs, data_dir).score()
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: pattern match counts and hash, and all kind:start:end spans."""
    docs = read_table(spark, data_dir, "documents")
    pii_spans = docs.select("doc_id", pii.detect_pii_spans().alias("spans"))
    matches = F.filter("spans", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return size(F.filter(matches, lambda span: span["kind"] == kind)).cast("long")

    return pii_spans.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        sha2(_format_spans(matches), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four most probable SentencePiece segmentations of each document."""
    vocabulary = PieceVocabulary.load(tokenizer_file(PIECE_VOCABULARY))
    encoded = pieces.encode_n_best(read_table(spark, data_dir, "documents"), vocabulary)
    return encoded.withColumn("n_pieces", size("piece_ids").cast("long"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each id divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors).search(vectors.filter("vec_id % 100 = 0"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on the corpus and score each document's pseudo-likelihood."""
    docs = read_table(spark, data_dir, "documents")
    return fit_language_model(docs).score(docs)


def _checksums(token_ids: pa.Array) -> pa.Array:
    ids, offsets = blocks.flatten_list_array(token_ids)
    sequences = np.split(ids.astype("<i4", copy=False), offsets[1:-1])
    return pa.array([zlib.crc32(sequence) for sequence in sequences], pa.int64())


def token_file_index(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write all documents to token files and read back each one's location, length and CRC-32."""
    files = TokenFiles(
        spark, output_path or f"{scratch.create_scratch_folder(spark, 'tokens')}/orc"
    )
    docs = read_table(spark, data_dir, "documents")
    files.write(docs, tokenizer_file(WORD_VOCABULARY), END_OF_DOCUMENT)
    return files.index(ids_crc32=arrow_udf(_checksums, "long")("token_ids"))


def build_training_batches(docs: DataFrame) -> DataFrame:
    """Build length-bucketed training batches from ``docs``, with one row per sequence.

    ``input_ids`` holds ``n_tokens`` document tokens, right-padded with the end-of-document token.
    """
    encoded = encode_documents(
        docs, tokenizer_file(WORD_VOCABULARY), END_OF_DOCUMENT, compact=True
    )
    return length_buckets.packed_sequences(
        length_buckets.pack_batches(encoded, END_OF_DOCUMENT)
    )


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build length-bucketed training batches for the full corpus, with one row per sequence."""
    return build_training_batches(read_table(spark, data_dir, "documents"))
