"""Score documents by masked pseudo-likelihood (Salazar, Liang, Nguyen and Kirchhoff, 2020).

Each token is predicted from its left and right context, and the log probabilities are summed.
Tokens are words (ASCII-lowercased) and runs of symbols.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exp,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from shoptrail.llm import blocks
from shoptrail.llm.blocks import Columns, TextBlock
from shoptrail.llm.tables import ARRAY_SLICES_SCHEMA, array_slices, sum_arrays
from shoptrail.llm.window_network import WindowNetwork
from shoptrail.operators.joins import lookup
from shoptrail.scratch import materialize

_WEIGHT_CHUNK_SIZE = 1 << 15
_COUNTING_BYTES = 4 << 20


@dataclass(frozen=True)
class MaskedTrainingConfig:
    """Training settings for the masked language model.

    Each epoch reads every document once and predicts a ``mask_rate`` fraction of its tokens. A
    context window excludes its centre, so every token can be a target, which is the default.

    An epoch is split into ``stages``, each using a separate shard of the documents. Tasks start a
    stage from the same weights and train independently with AdaGrad; their updates are averaged.
    The top ``lexicon_size`` words are shipped with each task and the rest are looked up with a
    join, so this setting does not affect scores.
    """

    lexicon_size: int = 200_000
    epochs: int = 1
    stages: int = 3
    mask_rate: float = 1.0
    batch_size: int = 2048
    learning_rate: float = 0.1
    seed: int = 0


def _hash_tokens(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = block.lowered().token_hashes(blocks.WORDS_AND_SYMBOL_RUNS)
    return hashes.view(np.int64), offsets


def _assign_units(ranks: np.ndarray, words: np.ndarray, num_units: int) -> np.ndarray:
    num_dedicated = num_units - num_units // 4
    unit_ids = np.where(
        (ranks >= 0) & (ranks < num_dedicated),
        ranks,
        num_dedicated + words % (num_units // 4),
    )
    return unit_ids.astype(np.min_scalar_type(num_units))


@dataclass(frozen=True)
class Lexicon:
    """Maps each word to a network unit and its log probability within that unit.

    The most frequent words get dedicated units; the last quarter of the units are shared hash
    buckets. ``unit_counts`` covers the whole corpus, including out-of-vocabulary (OOV) words,
    meaning those not listed in this lexicon.
    """

    words: pd.Index
    log_counts: np.ndarray
    unit_counts: np.ndarray

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's unit ID, log probability within that unit, and OOV flag.

        OOV words are given a count of one; their actual log count must be added later.
        """
        ranks = self.words.get_indexer(words)
        unit_ids = _assign_units(ranks, words, len(self.unit_counts))
        log_probs = (
            self.log_counts[ranks] - np.log(np.maximum(self.unit_counts, 1))[unit_ids]
        )
        return unit_ids, log_probs, ranks < 0


def count_words(
    docs_df: DataFrame, num_units: int, lexicon_size: int
) -> tuple[Lexicon, DataFrame]:
    """Count all tokens and return a lexicon and a ``word, uses`` DataFrame covering every word.

    The lexicon holds the ``lexicon_size`` most frequent words, extended if necessary to include
    every word with a dedicated unit.
    """

    def count_tokens(chunks: Iterable[tuple[pa.Array, TextBlock]]) -> Iterator[Columns]:
        return (
            pa.array(_hash_tokens(block)[0]).value_counts().flatten()
            for _, block in chunks
        )

    partial_counts_df = blocks.scan_blocks(
        docs_df, count_tokens, "word long, uses long", _COUNTING_BYTES
    )
    counts_df = materialize(
        partial_counts_df.groupBy("word").agg(F.sum("uses").alias("uses"))
    )
    num_buckets = num_units // 4
    num_dedicated = num_units - num_buckets
    top_words = (
        counts_df.orderBy(desc("uses"), "word")
        .limit(max(lexicon_size, num_dedicated))
        .toArrow()
    )
    words = np.asarray(top_words["word"])
    counts = np.asarray(top_words["uses"])

    # Sum all word counts by hash bucket, then subtract the words that have dedicated units.
    unit_counts = np.zeros(num_units)
    for bucket, count in (
        counts_df.groupBy(pmod("word", lit(num_buckets))).sum("uses").collect()
    ):
        unit_counts[num_dedicated + bucket] = count
    np.subtract.at(
        unit_counts,
        num_dedicated + words[:num_dedicated] % num_buckets,
        counts[:num_dedicated],
    )
    unit_counts[: len(counts[:num_dedicated])] = counts[:num_dedicated]
    return (
        Lexicon(pd.Index(words), np.log(np.append(counts, 1)), unit_counts),
        counts_df,
    )


def _context_windows(
    network: WindowNetwork, unit_ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the unit IDs around each token, padded with a sentinel at document boundaries."""
    radius = network.radius
    padded = np.insert(unit_ids, np.repeat(offsets, radius), network.units)
    positions = np.flatnonzero(padded != network.units)
    shifts = np.r_[-radius:0, 1 : radius + 1]
    return np.stack(
        [np.roll(padded, -shift).take(positions) for shift in shifts], axis=1
    )


def _adagrad_step(
    weights: np.ndarray, grad_sq_sums: np.ndarray, gradient: np.ndarray, lr: float
) -> None:
    """Apply one AdaGrad update in place. Overwrites ``gradient``."""
    for start in range(0, len(weights), _WEIGHT_CHUNK_SIZE):
        chunk = slice(start, start + _WEIGHT_CHUNK_SIZE)
        update = gradient[chunk]
        accumulator = grad_sq_sums[chunk]
        scale = np.square(update)
        accumulator += scale
        update *= lr
        update /= np.sqrt(accumulator, out=scale)
        weights[chunk] -= update


@dataclass(frozen=True)
class _Predictor:
    """The part of the model shipped to executors: a lexicon and a window network."""

    lexicon: Lexicon
    network: WindowNetwork
    weights: np.ndarray

    def scores(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token log probabilities and a mask of OOV tokens that still need a log count."""
        unit_ids, scores, is_oov = self.lexicon.look_up(words)
        contexts = _context_windows(self.network, unit_ids, offsets)
        return (
            scores + self.network.log_probabilities(self.weights, contexts, unit_ids),
            is_oov,
        )

    def document_scores(self, block: TextBlock) -> Columns:
        """Return each document's token count, sum of token ``scores``, and OOV tokens."""
        words, offsets = _hash_tokens(block)
        scores, is_oov = self.scores(words, offsets)
        score_sums = np.bincount(blocks.offsets_to_run_ids(offsets), scores, len(block))
        oov_words = blocks.as_lists(
            words[is_oov], blocks.counts_to_offsets(is_oov)[offsets]
        )
        return [np.diff(offsets), score_sums.astype(float), oov_words]

    def _masked_batches(
        self, block: TextBlock, config: MaskedTrainingConfig, rng: np.random.Generator
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        words, offsets = _hash_tokens(block)
        unit_ids = _assign_units(
            self.lexicon.words.get_indexer(words), words, self.network.units
        )
        contexts = _context_windows(self.network, unit_ids, offsets)
        masked_indices = rng.permutation(
            np.flatnonzero(rng.random(len(unit_ids)) < config.mask_rate)
        )
        for start in range(0, len(masked_indices), config.batch_size):
            batch = masked_indices[start : start + config.batch_size]
            yield contexts.take(batch, axis=0), unit_ids.take(batch)

    def trained_on(
        self, docs_df: DataFrame, config: MaskedTrainingConfig, stage: int
    ) -> "_Predictor":
        """Train one stage and return a new predictor, weighting task updates by example count."""

        def train_partition(
            chunks: Iterable[tuple[pa.Array, TextBlock]],
        ) -> Iterator[Columns]:
            rng = np.random.default_rng([config.seed, stage])
            weights = self.weights.copy()
            grad_sq_sums = np.ones_like(self.weights)
            num_examples = 0
            for _, block in chunks:
                for contexts, targets in self._masked_batches(block, config, rng):
                    gradient = self.network.gradient(weights, contexts, targets)
                    _adagrad_step(weights, grad_sq_sums, gradient, config.learning_rate)
                    num_examples += len(targets)
            if num_examples:
                yield array_slices(
                    np.append(weights - self.weights, np.float32(1)) * num_examples
                )

        slices_df = blocks.scan_blocks(docs_df, train_partition, ARRAY_SLICES_SCHEMA)
        sums = sum_arrays(slices_df, [len(self.weights) + 1], np.float32)
        return replace(
            self,
            weights=(self.weights + sums[:-1] / max(sums[-1], 1)).astype(np.float32),
        )


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A trained predictor and the materialized ``word, uses`` counts for its whole corpus.

    Words not seen in the corpus are scored as if they occurred once.
    """

    predictor: _Predictor
    word_counts: DataFrame

    def _with_log_counts(self, df: DataFrame) -> DataFrame:
        """Join on ``word`` to add ``log_count``, keeping only rows where it is non-zero."""
        repeated_words_df = self.word_counts.where("uses > 1")
        return lookup(
            df,
            repeated_words_df.select("word", log("uses").alias("log_count")),
            ["word"],
        )

    def token_scores(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's log probability given its context, and the document offsets.

        Looking up OOV words runs a Spark job, so this must be called on the driver.
        """
        words, offsets = _hash_tokens(block)
        scores, is_oov = self.predictor.scores(words, offsets)
        if is_oov.any():
            oov_tokens = pa.table(
                {"token": np.flatnonzero(is_oov), "word": words[is_oov]}
            )
            spark = self.word_counts.sparkSession
            matched = self._with_log_counts(spark.createDataFrame(oov_tokens)).toArrow()
            scores[np.asarray(matched["token"])] += np.asarray(matched["log_count"])
        return scores, offsets

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id, n_tokens, log_likelihood, perplexity`` for every row, in input order.

        Duplicate rows and null IDs are kept. Lower pseudo-perplexity means a document is more
        typical of the corpus. A document with no tokens has log likelihood 0 and null perplexity.
        """
        schema = "n_tokens long, partial double, unlisted array<long>"
        scored_df = blocks.map_documents(
            docs_df, self.predictor.document_scores, schema
        )
        # IDs may be duplicated or null, so add a surrogate key and materialize to keep it stable.
        scored_df = materialize(
            scored_df.withColumn("row", monotonically_increasing_id())
        )
        oov_corrections_df = (
            self._with_log_counts(
                scored_df.select("row", explode("unlisted").alias("word"))
            ).groupBy("row")
            # Decimal sums are order-independent, so identical texts get identical scores.
            .agg(
                F.sum(col("log_count").cast("decimal(18, 15)"))
                .cast("double")
                .alias("rest")
            )
        )
        log_likelihood = col("partial") + coalesce("rest", lit(0.0))
        return (
            scored_df.join(oov_corrections_df, "row", "left")
            .orderBy("row")
            .select("doc_id", "n_tokens", log_likelihood.alias("log_likelihood"))
            .withColumn("perplexity", exp(-try_divide("log_likelihood", "n_tokens")))
        )


def fit_language_model(
    docs_df: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    config: MaskedTrainingConfig = MaskedTrainingConfig(),
) -> MaskedLanguageModel:
    """Count words and train a masked language model on all documents, including duplicates.

    If the corpus has no tokens, the model treats all words as equally likely. The weights vary
    slightly with partitioning but are unaffected by task retries.
    """
    lexicon, word_counts_df = count_words(docs_df, network.units, config.lexicon_size)
    weights = network.initial_weights(lexicon.unit_counts, config.seed)
    predictor = _Predictor(lexicon, network, weights)
    shard = pmod(xxhash64("doc_id"), lit(config.stages))
    for stage in range(config.epochs * config.stages):
        predictor = predictor.trained_on(
            docs_df.where(shard == stage % config.stages), config, stage
        )
    return MaskedLanguageModel(predictor, word_counts_df)
