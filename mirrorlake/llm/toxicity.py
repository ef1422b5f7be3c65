"""Toxicity scores by FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Words are runs of letters in lower case.  A text's features are the presence of its words, its
pairs of neighbouring words, and its pairs with one word between them, hashed to ``2**BITS``
coordinates.  Per-coordinate learning rates and an L1 penalty leave few weights non-zero, so the
model is a small array that every task can hold.  Training documents are dealt over shards that
learn side by side; the model is the mean of their weights.

Null and empty texts have no features and get the score of the intercept.  Repeated rows score
alike.  Without labelled rows every score is 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorlake.llm.text import GOLDEN, fold, map_arrow, mix, pieces, words_of
from mirrorlake.tables import read_table

BITS = 20
#: Bytes of text whose features are held at once.
PIECE = 1 << 20
#: Score from which a text counts as toxic.
THRESHOLD = 0.3
NOT_LETTERS = r"[^\pL]+"
#: Labelled rows used for training, about; more rows are thinned by a hash of their id.
MAX_LABELLED = 24_000
SHARD_ROWS = 6_000
EPOCHS, ALPHA, BETA, L1, L2 = 4, 1.0, 1.0, 6.0, 0.0


@dataclass
class Weights:
    """The non-zero coordinates in rising order, their weights, and the intercept."""

    at: np.ndarray
    value: np.ndarray
    intercept: float


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(owner, coordinate) of every n-gram and skip-gram of every text, repeats included."""
    words = words_of(pc.utf8_lower(pc.fill_null(texts, "")), NOT_LETTERS)
    h, owner = words.hashes(), words.owners
    found, owners = [mix(h)], [owner]
    for gap, factor in ((1, GOLDEN), (2, np.uint64(0xC2B2AE3D27D4EB4F))):
        if len(h) > gap:
            same = owner[gap:] == owner[:-gap]
            found.append(mix(h[:-gap] * factor + h[gap:])[same])
            owners.append(owner[gap:][same])
    return np.concatenate(owners), (np.concatenate(found) >> np.uint64(64 - BITS)).astype("int32")


def _distinct(owner: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(owner.astype("int64") << BITS | at)
    return pairs >> BITS, pairs & ((1 << BITS) - 1)


def learn_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """FTRL-proximal over one shard's ``text`` and ``label``, in the order of ``turn``."""
    rows = rows.sort_values("turn")
    examples = []
    for batch in pieces(iter(pa.Table.from_pandas(rows[["text"]], preserve_index=False).to_batches()), limit=PIECE):
        owner, at = _distinct(*features(batch.column("text")))
        examples += np.split(at.astype("int32"), np.searchsorted(owner, np.arange(1, batch.num_rows)))
    size = 1 << BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)  # the last coordinate is the intercept
    weight = lambda i: np.where(np.abs(z[i]) <= penalty[i], 0.0, -(z[i] - np.sign(z[i]) * penalty[i])
                                / ((BETA + np.sqrt(n[i])) / ALPHA + L2))
    penalty = np.full(size + 1, L1)
    penalty[size] = 0.0
    for _ in range(EPOCHS):
        for at, label in zip(examples, rows["label"].to_numpy()):
            i = np.append(at, size)
            w = weight(i)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[i] += error - (np.sqrt(n[i] + error * error) - np.sqrt(n[i])) / ALPHA * w
            n[i] += error * error
    w = weight(np.arange(size + 1))
    kept = np.append(np.flatnonzero(w[:size]), size)
    return pd.DataFrame({"at": kept.astype("int32"), "value": w[kept]})


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Weights:
    """Weights learned from the ``text`` of ``docs`` by the ``label`` (0 or 1) that ``labels`` gives its ``doc_id``."""
    labels = labels.select("doc_id", "label").where("label IS NOT NULL")
    rows = labels.count()
    if not rows:
        return Weights(np.zeros(0, "int64"), np.zeros(0), -np.inf)
    turn = F.xxhash64("doc_id")
    share = min(1.0, max_labelled / rows)
    shards = max(1, round(rows * share / SHARD_ROWS))
    sample = docs.select("doc_id", "text").join(labels.where(F.pmod(turn, F.lit(1 << 20)) < share * (1 << 20)), "doc_id")
    learned = (sample.select("text", "label", turn.alias("turn"), F.pmod(F.hash("doc_id"), F.lit(shards)).alias("shard"))
               .groupBy("shard").applyInPandas(learn_shard, "at int, value double")
               .groupBy("at").agg((F.sum("value") / shards).alias("value")).toPandas().sort_values("at"))
    if learned.empty:  # no labelled row has a document
        return Weights(np.zeros(0, "int64"), np.zeros(0), -np.inf)
    at, value = learned["at"].to_numpy(), learned["value"].to_numpy()
    return Weights(at[:-1], value[:-1], float(value[-1]))


def probabilities(texts: pa.Array, dense: np.ndarray, intercept: float) -> np.ndarray:
    """The model's probability from 0 to 1 that each text is toxic; ``dense`` holds all coordinates."""
    owner, at = features(texts)
    used = dense[at] != 0
    owner, at = _distinct(owner[used], at[used])
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-np.bincount(owner, dense[at], len(texts)) - intercept))


def _scored(docs: DataFrame, weights: Weights):
    """A function from batches to pairs of a batch and its scores."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches):
        dense = np.zeros(1 << BITS)
        dense[shared.value.at] = shared.value.value
        for piece in pieces(batches, limit=PIECE):
            yield piece, probabilities(piece.column("text"), dense, shared.value.intercept)

    return run


def score(docs: DataFrame, weights: Weights) -> DataFrame:
    """``doc_id`` and ``score`` of every row."""
    scored = _scored(docs, weights)
    return map_arrow(docs, ["doc_id", "text"], lambda batches: (
        pa.record_batch({"doc_id": piece.column("doc_id"), "score": scores}) for piece, scores in scored(batches)),
        "doc_id long, score double")


def without_toxic(docs: DataFrame, weights: Weights, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, all columns, that score below ``threshold``."""
    scored = _scored(docs, weights)
    return docs.mapInArrow(lambda batches: (piece.filter(pa.array(scores < threshold)) for piece, scores in scored(batches)), docs.schema)


def learn_from_tables(docs: DataFrame, labels: DataFrame) -> Weights:
    """Weights from the labelled documents that are not set aside for tests."""
    marked = labels.where(fold(F.col("doc_id"), 4) != 2).select("doc_id", F.col("toxic").alias("label"))
    return train(docs, marked)


def toxicity_scores(spark: SparkSession, folder: str, threshold: float = THRESHOLD) -> DataFrame:
    """Every document's toxicity: doc_id, held_out, score, and predicted = 1 from ``threshold`` on."""
    docs = read_table(spark, folder, "documents")
    scored = score(docs, learn_from_tables(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
