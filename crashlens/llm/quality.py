"""Text quality scores from a factorisation machine trained on labelled documents."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_BUCKETS = 1024
FACTORS = 8
#: Labelled documents the model is fitted on, at most.
TRAINING_DOCUMENTS = 8_000
EPOCHS = 25
#: Documents scored below this are rejected.
ACCEPT_SCORE = 0.3

_LINE = re.compile(rb"[^\n]+")
_UPPER, _LOWER, _DIGIT = (np.arange(a, b) for a, b in ((65, 91), (97, 123), (48, 58)))
_STOPS, _MARKS = np.frombuffer(b".,;:!?'\"()-", np.uint8), np.frombuffer(b"#$%&*+/<=>@[\\]^_`{|}~", np.uint8)
STRUCTURE_SIZE = 14


def text_features(text: str | None) -> np.ndarray:
    """One text as hashed word frequencies of length one, then its structure and length figures."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.lower().split()
    out = np.zeros(WORD_BUCKETS + STRUCTURE_SIZE, dtype=np.float32)
    size, count = max(1, len(raw)), max(1, len(words))
    hashes = np.fromiter(map(zlib.crc32, words), dtype=np.int64, count=len(words))
    buckets = np.bincount(hashes & (WORD_BUCKETS - 1), minlength=WORD_BUCKETS)
    out[:WORD_BUCKETS] = buckets / max(1.0, np.sqrt(float(buckets @ buckets)))
    chars = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    lines = _LINE.findall(raw)
    distinct = len(set(words)) / count
    out[WORD_BUCKETS:] = (
        np.log1p(len(raw)),
        np.log1p(len(words)),
        chars[_UPPER].sum() / size,
        chars[_LOWER].sum() / size,
        chars[_DIGIT].sum() / size,
        chars[_STOPS].sum() / size,
        chars[_MARKS].sum() / size,
        chars[128:].sum() / size,
        len(raw) / count,
        distinct,
        distinct * np.log1p(count),
        float(np.mean(hashes[1:] == hashes[:-1])) if len(words) > 1 else 0.0,
        len(lines) / count,
        1 - len(set(lines)) / max(1, len(lines)),
    )
    return out


class FactorisationMachine:
    """Logistic model with a weight per feature and a low-rank weight per pair of features."""

    def __init__(self, centre: np.ndarray, scale: np.ndarray, seed: int = 7):
        size = WORD_BUCKETS + STRUCTURE_SIZE
        self.centre, self.scale = centre, scale
        self.bias = np.zeros(1, dtype=np.float32)
        self.weights = np.zeros(size, dtype=np.float32)
        self.factors = np.random.default_rng(seed).normal(0, 0.05, (size, FACTORS)).astype(np.float32)

    def scaled(self, rows: np.ndarray) -> np.ndarray:
        """Features with the structure figures brought to a common scale."""
        rows = rows.copy()
        rows[:, WORD_BUCKETS:] = np.clip((rows[:, WORD_BUCKETS:] - self.centre) / self.scale, -4, 4) / 2
        return rows

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """The log-odds of scaled rows.

        The sum over all pairs i < j of <v_i, v_j> x_i x_j equals half the sum over factors of
        (sum_i v_i x_i)^2 - sum_i (v_i x_i)^2, which is linear in the number of features.
        """
        sums = rows @ self.factors
        squares = (rows * rows) @ (self.factors * self.factors)
        return self.bias + rows @ self.weights + 0.5 * (sums * sums - squares).sum(1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probabilities of label 1 for unscaled features, rounded so that they don't depend on the batch."""
        margin = self.margin(self.scaled(rows).astype(np.float64))
        return np.round(1 / (1 + np.exp(-np.clip(margin, -30, 30))), 9)

    def fit(self, rows: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS, penalty: float = 1e-4) -> None:
        """Minimise log loss with Adam over mini-batches."""
        rows, order = self.scaled(rows), np.random.default_rng(11)
        params = [self.bias, self.weights, self.factors]
        first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
        for _ in range(epochs):
            shuffled = order.permutation(len(rows))
            for start in range(0, len(rows), 128):
                x, y = rows[shuffled[start : start + 128]], labels[shuffled[start : start + 128]]
                slope = ((1 / (1 + np.exp(-np.clip(self.margin(x), -30, 30))) - y) / len(x)).astype(np.float32)
                pairs = x.T @ (slope[:, None] * (x @ self.factors))
                pairs -= self.factors * ((x * x).T @ slope)[:, None]
                grads = [slope.sum(keepdims=True), x.T @ slope + penalty * self.weights, pairs + penalty * self.factors]
                step += 1
                for p, g, m, v in zip(params, grads, first, second, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def _features(texts: pd.Series) -> pd.Series:
    return pd.Series([text_features(t).tobytes() for t in texts])


def train(docs: DataFrame, labels: DataFrame, label: str = "quality") -> FactorisationMachine:
    """Fit a model on ``docs(doc_id, text)`` with the 0/1 column ``label`` of ``labels``.

    Uses the ``TRAINING_DOCUMENTS`` labelled ids that come first by hash, so the driver holds
    a bounded table of features. Rows without a label are ignored, and of rows with the same
    id one counts. Without any labelled document the model scores everything 0.5.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    sample = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS))
    features = F.pandas_udf(_features, "binary")
    rows = docs.select("doc_id", "text").join(sample, "doc_id").select("doc_id", features("text").alias("x"), "label")
    found = rows.groupBy("doc_id").agg(F.min("x").alias("x"), F.min("label").alias("label")).toPandas()
    found = found.sort_values("doc_id")  # the order of rows must not change the model
    rows = np.frombuffer(b"".join(map(bytes, found["x"])), dtype=np.float32).reshape(-1, WORD_BUCKETS + STRUCTURE_SIZE)
    structure = rows[:, WORD_BUCKETS:] if len(rows) else np.zeros((1, STRUCTURE_SIZE), np.float32)
    model = FactorisationMachine(structure.mean(0), structure.std(0) + 1e-3)
    if len(rows):
        model.fit(rows, found["label"].to_numpy(np.float32))
    return model


def score_column(model: FactorisationMachine, text: str = "text"):
    """A column with the model's score of each whole text; NULL counts as empty."""

    def score(texts: pd.Series) -> pd.Series:
        parts = [
            model.score(np.stack([text_features(t) for t in texts.iloc[i : i + 256]]))
            for i in range(0, len(texts), 256)
        ]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return F.pandas_udf(score, "double")(text)


def is_held_out() -> F.Column:
    """Whether a ``doc_id`` belongs to the fifth of documents that models never learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs``.

    The model learns from labelled documents that are not held out; only the text goes into a
    score. ``predicted`` is 1 from a score of ``ACCEPT_SCORE``. Empty and NULL texts are
    scored like any other, and repeated rows are returned as often as they came.
    """
    model = train(docs, labels.where(~is_held_out()))
    scored = docs.select("doc_id", is_held_out().alias("held_out"), score_column(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT_SCORE).cast("int"))


def keep_accepted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose score reaches ``ACCEPT_SCORE``, with their columns unchanged."""
    model = train(docs, labels.where(~is_held_out()))
    return docs.where(score_column(model) >= ACCEPT_SCORE)


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of the whole documents table."""
    return score_quality(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet")
    )
