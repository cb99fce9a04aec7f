"""A fastText-style document classifier using learned subword embeddings (Joulin et al., 2017).

Word and character n-grams are hashed into an embedding table. A document is represented by the
mean of its embeddings, and a softmax layer maps that to class probabilities. Both are trained on
the executors by stochastic gradient descent with model averaging: in each round, every shard of
the training set starts from the same model, and the resulting models are averaged.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from stintwise.llm.columns import quoted_col, sanitize_text
from stintwise.llm.hashing import ngram_hashes, word_hashes
from stintwise.llm.tasks import TransientCacheMixin, share
from stintwise.sources import files
from stintwise.sources.scratch import materialize

MAX_WORD_NGRAM = 2
MAX_CHAR_NGRAM = 4
# Weight of an immediately repeated word, in n-grams: roughly its number of character n-grams.
DOUBLED_WORD_NGRAMS = 16
QUALITY_THRESHOLD = 0.3

# Shard models are averaged per parameter block, so only the mean is collected to the driver.
PARAMETER_BLOCKS = 32
BLOCK_SCHEMA = "block long, values binary"


def subword_buckets(text: str, n_buckets: int) -> Iterator[np.ndarray]:
    """Yield the hash bucket ids of a text's n-grams, one array per n-gram type. Case-sensitive."""
    words = word_hashes(text.encode().split())
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    char_ngrams = islice(ngram_hashes(code_points, MAX_CHAR_NGRAM), 1, None)
    shift = np.uint64(65 - n_buckets.bit_length())
    for hashes in chain(ngram_hashes(words, MAX_WORD_NGRAM), char_ngrams):
        yield (hashes >> shift).view(np.int64)
    # Immediately repeated words also map to bucket 0, so repetition is detected for unseen words.
    yield np.zeros(
        DOUBLED_WORD_NGRAMS * np.count_nonzero(words[1:] == words[:-1]), np.int64
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()


@dataclass
class SubwordModel(TransientCacheMixin):
    """Classifier weights: ``embeddings`` has a row per hash bucket, ``output`` a column per class."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @cached_property
    def _bucket_logits(self) -> np.ndarray:
        # The output layer is linear, so it can be applied before mean pooling instead of after.
        # Softmax is shift-invariant, so only logits relative to the first class are needed.
        return (self.output[:, 1:] - self.output[:, :1]).T @ self.embeddings.T

    def probabilities(self, text: str) -> np.ndarray:
        logit_sums, n_ngrams = np.zeros(len(self.bias)), 0
        for bucket_ids in subword_buckets(text, len(self.embeddings)):
            for label, logits in enumerate(self._bucket_logits, 1):
                logit_sums[label] += logits[bucket_ids].sum()
            n_ngrams += len(bucket_ids)
        return _softmax(logit_sums / n_ngrams + self.bias)

    def learn(
        self, text: str, label: int, embedding_rate: float, output_rate: float
    ) -> None:
        """Take one SGD step on the cross-entropy loss of a single document."""
        ngram_buckets = np.concatenate(
            list(subword_buckets(text, len(self.embeddings)))
        )
        bucket_ids, counts = np.unique(ngram_buckets, return_counts=True)
        weights = (counts / len(ngram_buckets)).astype(np.float32)
        vectors = self.embeddings.take(bucket_ids, axis=0)
        doc_embedding = weights @ vectors
        error = _softmax(doc_embedding @ self.output + self.bias)
        error[label] -= 1
        # Damp the learning rate, or a text with few distinct n-grams would overshoot in one step.
        damped_rate = embedding_rate / (1 + embedding_rate * float(weights @ weights))
        self.embeddings[bucket_ids] = vectors - np.outer(
            weights, damped_rate * (self.output @ error)
        )
        self.output -= output_rate * np.outer(doc_embedding, error)
        self.bias -= output_rate * error

    def arrays(self) -> tuple[np.ndarray, ...]:
        return self.embeddings, self.output, self.bias

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, *self.arrays())
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> SubwordModel:
        return cls(*np.load(io.BytesIO(content)).values())

    def parameters(self) -> np.ndarray:
        return np.concatenate(self.arrays(), axis=None)

    def with_parameters(self, parameters: np.ndarray) -> SubwordModel:
        shapes = [array.shape for array in self.arrays()]
        flat_arrays = np.split(
            parameters, np.cumsum([math.prod(shape) for shape in shapes[:-1]])
        )
        return SubwordModel(*map(np.reshape, flat_arrays, shapes))

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_bytes_atomic(spark, path, self.to_bytes())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SubwordModel:
        return cls.from_bytes(files.read_bytes(spark, path))


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a classifier.

    ``max_examples`` caps the number of labelled documents, which are sampled by a seeded hash of
    their id. Each round runs at least ``shard_steps`` steps on each of up to ``max_shards`` shards,
    using multiple epochs if the training set is small. The model has ``2 ** bucket_bits``
    embeddings of ``dimensions`` floats, which bounds the size of what is broadcast or collected.
    """

    max_examples: int = 20_000
    classes: int = 2
    bucket_bits: int = 18
    dimensions: int = 8
    rounds: int = 3
    shard_steps: int = 2_500
    max_shards: int = 6
    embedding_rate: float = 300.0
    output_rate: float = 0.02
    seed: int = 42

    def untrained(self) -> SubwordModel:
        rng = np.random.default_rng(self.seed)
        output = rng.normal(0, self.dimensions**-0.5, (self.dimensions, self.classes))
        embeddings = np.zeros((1 << self.bucket_bits, self.dimensions), np.float32)
        bias = np.zeros(self.classes, np.float32)
        return SubwordModel(embeddings, output.astype(np.float32), bias)


def _average_block(versions: pa.Table) -> pa.Table:
    # Sort so that floating-point rounding does not depend on the order in which shards arrive.
    values = [
        np.frombuffer(blob, np.float32)
        for blob in sorted(versions["values"].to_pylist())
    ]
    return pa.table(
        {"block": versions["block"][:1], "values": [np.mean(values, axis=0).tobytes()]}
    )


def _train_round(
    examples_df: DataFrame,
    n_examples: int,
    model: SubwordModel,
    round_index: int,
    training: TrainingConfig,
) -> SubwordModel:
    n_epochs = math.ceil(training.shard_steps / n_examples)
    n_shards = min(training.max_shards, n_examples * n_epochs // training.shard_steps)
    steps_per_shard = n_examples * n_epochs / n_shards
    broadcast_model = share(examples_df.sparkSession, model.to_bytes())

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = SubwordModel.from_bytes(broadcast_model.value)
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        for step, (text, label) in enumerate(rows):
            decay = 1 - (round_index + min(step / steps_per_shard, 1)) / training.rounds
            learning_rates = (
                decay * training.embedding_rate,
                decay * training.output_rate,
            )
            local_model.learn(text.as_py(), label.as_py(), *learning_rates)
        for block, values in enumerate(
            np.array_split(local_model.parameters(), PARAMETER_BLOCKS)
        ):
            yield pa.record_batch({"block": [block], "values": [values.tobytes()]})

    blocks = (
        examples_df.withColumn("visit", explode(sequence(lit(1), lit(n_epochs))))
        .withColumn(
            "turn", xxhash64("id", "label", "visit", lit(training.seed + round_index))
        )
        .repartitionById(n_shards, pmod("turn", lit(n_shards)).cast("int"))
        .sortWithinPartitions("turn")
        .select("text", "label")
        .mapInArrow(train_shard, BLOCK_SCHEMA)
        .repartition(PARAMETER_BLOCKS // 2, "block")
        .groupBy("block")
        .applyInArrow(_average_block, BLOCK_SCHEMA)
        .collect()
    )
    broadcast_model.destroy()
    averages = [np.frombuffer(values, np.float32) for _, values in sorted(blocks)]
    return model.with_parameters(np.concatenate(averages))


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    text_column: str = "text",
    id_column: str = "doc_id",
    training: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Train a classifier for the classes 0, 1, ... in ``labels``, using only the text of ``docs``.

    Texts are not truncated. Labels that are null, out of range or have no matching document are
    ignored. Rows are deduplicated, and if an id has several texts the lexicographically smallest
    is used. With no training examples, the model predicts a uniform distribution. The result does
    not depend on how the inputs are partitioned.
    """
    sampled_labels_df = (
        labels.select(
            quoted_col(id_column).alias("id"), quoted_col(label_column).alias("label")
        )
        .filter(col("label").isin(*range(training.classes)) & col("id").isNotNull())
        .distinct()
        .orderBy(xxhash64("id", lit(training.seed)), "id", "label")
        .limit(training.max_examples)
    )
    examples_df = materialize(
        docs.select(
            quoted_col(id_column).alias("id"), quoted_col(text_column).alias("text")
        )
        .join(broadcast(sampled_labels_df), "id")
        .groupBy("id", col("label").cast("int").alias("label"))
        .agg(F.min(sanitize_text("text")).alias("text"))
    )
    model = training.untrained()
    n_examples = examples_df.count()
    for round_index in range(training.rounds if n_examples else 0):
        model = _train_round(examples_df, n_examples, model, round_index, training)
    return model


def class_probability(
    spark: SparkSession, model: SubwordModel, text_column: str = "text", label: int = 1
) -> Column:
    """Return the probability of ``label`` for the full text. Null is scored as an empty string."""
    broadcast_model = share(spark, model)

    @arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        scores = [
            broadcast_model.value.probabilities(text.as_py())[label] for text in texts
        ]
        return pa.array(scores, pa.float64())

    return probability(sanitize_text(text_column))


def score_quality(
    docs: DataFrame,
    model: SubwordModel,
    text_column: str = "text",
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if ``score >= threshold``) columns without a shuffle.

    Existing columns with those names are overwritten, and duplicate rows are preserved.
    """
    scored_df = docs.withColumn(
        "score", class_probability(docs.sparkSession, model, text_column)
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame,
    model: SubwordModel,
    text_column: str = "text",
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Filter to the rows that :func:`score_quality` predicts as 1, leaving the schema unchanged."""
    return docs.filter(
        class_probability(docs.sparkSession, model, text_column) >= threshold
    )
