"""A quality classifier: pooled word vectors, a two-layer network and temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from shoptrail.llm import blocks
from shoptrail.llm.blocks import Columns, TextBlock
from shoptrail.llm.random_indexing import (
    RandomIndexingConfig,
    WordVectors,
    learn_word_vectors,
)
from shoptrail.llm.tables import bounded_sample

_TEMPERATURES = np.geomspace(0.2, 20, 81)


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training settings for the quality classifier.

    At most ``max_examples`` labelled documents are sampled by ID hash. One in every
    ``calibration_stride`` examples of each class is held out to fit the temperature.
    """

    max_examples: int = 30_000
    calibration_stride: int = 5
    hidden_units: int = 48
    steps: int = 2500
    batch_size: int = 128
    learning_rate: float = 0.005
    weight_decay: float = 0.001
    seed: int = 0


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class QualityNetwork:
    """A binary classifier with standardised inputs, one ReLU hidden layer and a logit output."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def weights(self) -> list[np.ndarray]:
        """Return the trainable parameter arrays, which training updates in place."""
        return [
            self.hidden_weights,
            self.hidden_bias,
            self.output_weights,
            self.output_bias,
        ]

    def _layers(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of label 1."""
        return self._layers(features)[2]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1."""
        return _sigmoid(self.logits(features) / self.temperature)

    def gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the same order as ``weights``."""
        inputs, hidden, logits = self._layers(features)
        d_logits = (_sigmoid(logits) - labels) / len(labels)
        d_hidden = np.outer(d_logits, self.output_weights) * (hidden > 0)
        return [
            inputs.T @ d_hidden,
            d_hidden.sum(axis=0),
            d_logits @ hidden,
            d_logits.sum(keepdims=True),
        ]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy on held-out labels, or 1 if none exist.

    Uses Platt's target smoothing to avoid overconfidence on small samples.
    """
    if not len(labels):
        return 1.0
    num_pos = labels.sum()
    num_neg = len(labels) - labels.sum()
    targets = np.where(labels == 1, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


def fit_network(
    features: np.ndarray, labels: np.ndarray, config: QualityTrainingConfig
) -> QualityNetwork:
    """Train with Adam and calibrate. If a class is missing, predict the smoothed class prior."""
    rng = np.random.default_rng(config.seed)
    num_features = features.shape[1]
    hidden_units = config.hidden_units
    positives = np.flatnonzero(labels == 1)
    negatives = np.flatnonzero(labels == 0)
    network = QualityNetwork(
        centre=np.zeros(num_features),
        scale=np.ones(num_features),
        hidden_weights=rng.normal(0, num_features**-0.5, (num_features, hidden_units)),
        hidden_bias=np.zeros(hidden_units),
        output_weights=np.zeros(hidden_units),
        output_bias=np.log([(len(positives) + 1) / (len(negatives) + 1)]),
    )
    if not (len(positives) and len(negatives)):
        return network

    stride = config.calibration_stride
    holdout_indices = np.concatenate(
        [positives[stride - 1 :: stride], negatives[stride - 1 :: stride]]
    )
    train_indices = np.setdiff1d(np.arange(len(labels)), holdout_indices)
    network = replace(
        network, centre=features.mean(axis=0), scale=features.std(axis=0) + 1e-3
    )
    moments = [np.zeros((2, *weights.shape)) for weights in network.weights()]
    for step in range(1, config.steps + 1):
        batch = rng.choice(train_indices, config.batch_size)
        lr = config.learning_rate * (1 - step / (config.steps + 1))
        lr *= np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        gradients = network.gradients(features[batch], labels[batch])
        for weights, gradient, (exp_avg, exp_avg_sq) in zip(
            network.weights(), gradients, moments
        ):
            gradient += config.weight_decay * weights
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient * gradient - exp_avg_sq)
            weights -= lr * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
    temperature = fit_temperature(
        network.logits(features[holdout_indices]), labels[holdout_indices]
    )
    return replace(network, temperature=temperature)


@dataclass(frozen=True)
class QualityModel:
    """Scores document quality using only the words in the text."""

    word_vectors: WordVectors
    network: QualityNetwork

    def _scores(self, block: TextBlock) -> np.ndarray:
        features = self.word_vectors.pool(block)
        # Round off floating-point noise from the matrix product, which varies with the batch.
        scores = self.network.probabilities(features).round(9)
        return np.where(features.any(axis=1), scores, 0.0)

    def score(self, text_col: Column | str = "text") -> Column:
        """Return the probability that the full text is high quality; 0 if null, empty or blank."""
        return blocks.map_text_column(text_col, self._scores, "double")


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    indexing_config: RandomIndexingConfig = RandomIndexingConfig(),
    training_config: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Fit word vectors on all of ``docs_df`` and the network on ``labels_df`` (``doc_id, label``).

    Labels other than 0 and 1, or with no matching document, are ignored, and examples are
    deduplicated. With no examples, any text containing a word scores 0.5.
    """
    word_vectors = learn_word_vectors(docs_df, indexing_config)
    num_features = word_vectors.pooled_size

    def extract_features(block: TextBlock) -> Columns:
        offsets = num_features * np.arange(len(block) + 1)
        return [blocks.as_lists(word_vectors.pool(block).ravel(), offsets)]

    labels_df = labels_df.select("doc_id", "label").filter(col("label").isin(0, 1))
    sample_df = bounded_sample(
        labels_df, "doc_id", labels_df.count(), training_config.max_examples
    )
    sample_df = broadcast(docs_df.sparkSession.createDataFrame(sample_df.toArrow()))
    examples = (
        blocks.map_documents(
            docs_df.join(sample_df, "doc_id", "semi"),
            extract_features,
            "features array<float>",
        )
        .join(sample_df, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("label", "ascending")])
    )
    features = blocks.flatten_list_array(examples["features"])[0].reshape(
        -1, num_features
    )
    network = fit_network(features, np.asarray(examples["label"]), training_config)
    return QualityModel(word_vectors, network)
