"""Text probabilities by a hidden Markov model over word classes.

Frequent words are classes of their own; all others share classes by their last letters.  The model's
latent states emit classes, and a class emits its words as often as the corpus has them, so

    P(text) = P(classes by the Markov model) * product of P(word | class)

for a text of words seen in training.  A class keeps the share of one more word back, which each unseen
word gets in full, so texts with several different unseen words are rated a little too high.

Words are counted over all training texts.  Baum-Welch starts from a small sample; every later round
sums expected counts over all training texts, task by task.  Long texts are worked on in runs of
``RUN`` words side by side: products of each run's steps first tell with which states it begins and
ends.  Texts are scored whole, by the scaled forward recursion.  Counts of the most frequent words are
sent to every task; all others are joined.

Tokens are the words of a text and one end.  Null, empty and blank texts are just the end.  Repeated
rows and ids each get their own row.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorlake.llm.text import fold, map_arrow, pieces, words_of
from mirrorlake.plans.lineage import cut
from mirrorlake.tables import read_table

STATES = 8
OWN_CLASSES, SHARED_CLASSES = 4096, 4096
#: Words whose counts every task holds.
HELD_WORDS = 1 << 17
RUN = 2048
FIRST_TEXTS, FIRST_ROUNDS, ROUNDS = 1_000, 12, 2


@dataclass
class Counts:
    """Training tokens: the table of all word counts, and what every task holds of it."""

    table: DataFrame
    held: pa.Array  # most frequent words, in falling order
    held_counts: np.ndarray
    own: int  # the first of them, which are classes of their own
    class_logs: np.ndarray  # log10 of the denominator of P(word | class), by shared class
    texts: int
    tokens: int
    distinct: int

    @property
    def end_class(self) -> int:
        return self.own + SHARED_CLASSES


@dataclass
class Markov:
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # class by state


def _words(texts: pa.Array):
    return words_of(pc.ascii_lower(pc.fill_null(texts, "")))


def count_words(docs: DataFrame) -> Counts:
    """Counts over the ``text`` of all rows."""

    def run(batches):
        for piece in pieces(batches):
            words = _words(piece.column("text"))
            yield pa.record_batch({"word": words.vocabulary.cast(pa.string()),
                                   "n": pa.array(np.bincount(words.codes, minlength=len(words.vocabulary)), pa.int64())})

    table = cut(map_arrow(docs, ["text"], run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")))
    level = F.floor(8 * F.log2("n")).cast("int")
    levels = table.groupBy(level.alias("level")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).orderBy(F.desc("level")).collect()

    def above(most: int) -> int:
        """The lowest level from which on there are at most so many words."""
        total, found = 0, 1 << 20
        for r in levels:
            total += r["words"]
            if total > most:
                break
            found = r["level"]
        return found

    held = table.where(level >= above(HELD_WORDS)).toPandas().sort_values(["n", "word"], ascending=[False, True])
    own = int((np.floor(8 * np.log2(held["n"].to_numpy())) >= above(OWN_CLASSES)).sum()) if len(held) else 0
    shared = F.crc32(F.substring("word", -3, 3)) % SHARED_CLASSES
    totals = table.where(level < above(OWN_CLASSES)).groupBy(shared.alias("class")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()
    room = np.full(SHARED_CLASSES, 0.5)
    for r in totals:
        room[r["class"]] = r["n"] + 0.5 * (r["v"] + 1)
    texts = docs.count()
    return Counts(table, pa.array(held["word"], pa.string()), held["n"].to_numpy(), own, np.log10(room), texts,
                  sum(r["n"] for r in levels) + texts, sum(r["words"] for r in levels) + (texts > 0))


def _classes(vocabulary: pa.Array, held: pa.Array, own: int) -> tuple[np.ndarray, np.ndarray]:
    """Class of every word, and its place among the held words (-1 if not held)."""
    at = pc.fill_null(pc.index_in(vocabulary, held), -1).to_numpy()
    ends = pc.dictionary_encode(pc.utf8_slice_codeunits(vocabulary, start=-3))
    shared = np.array([zlib.crc32(e.encode()) % SHARED_CLASSES for e in ends.dictionary.to_pylist()], "int64")
    return np.where((at >= 0) & (at < own), at, own + shared[ends.indices.to_numpy()] if len(at) else at), at


def _sequences(classes: np.ndarray, starts: np.ndarray, end_class: int) -> tuple[np.ndarray, np.ndarray]:
    """Class sequences with the end after every text, and where each begins."""
    return np.insert(classes, starts[1:], end_class), starts + np.arange(len(starts))


def forward(model: Markov, seen: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Natural logarithm of each sequence's probability; all sequences advance side by side."""
    lengths = np.diff(starts)
    order = np.argsort(-lengths, kind="stable")
    begins, active = starts[:-1][order], np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    total, state = np.zeros(len(order)), np.tile(model.start, (len(order), 1))
    for t, n in enumerate(active):
        state = state[:n] * model.emit[seen[begins[:n] + t]]
        scale = state.sum(axis=1)
        total[:n] += np.log(scale)
        state = (state / scale[:, None]) @ model.move
    found = np.empty(len(order))
    found[order] = total
    return found


def edges(model: Markov, seen: np.ndarray, starts: np.ndarray, continues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each run of a text: the states it begins with, given all before, and what follows it, by its first state.

    Runs that continue the one before them are marked.  A run's steps multiply to one matrix, for all
    runs at once; only these matrices are then gone through in order.
    """
    enter, after = np.tile(model.start, (len(continues), 1)), np.ones((len(continues), STATES))
    parts = np.flatnonzero(continues | np.append(continues[1:], False))
    lengths = np.diff(starts)[parts]
    order = np.argsort(-lengths, kind="stable")
    begins, steps = starts[:-1][parts][order], np.tile(np.eye(STATES), (len(parts), 1, 1))
    for t, n in enumerate(np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")):
        step = (steps[:n] * model.emit[seen[begins[:n] + t]][:, None]) @ model.move
        steps[:n] = step / step.sum(axis=(1, 2), keepdims=True)
    of = dict(zip(parts[order].tolist(), steps))
    for k in np.flatnonzero(continues).tolist():
        enter[k] = enter[k - 1] @ of[k - 1]
        enter[k] /= enter[k].sum()
    for k in np.flatnonzero(continues)[::-1].tolist():
        last = k + 1 == len(continues) or not continues[k + 1]
        after[k - 1] = of[k] @ (np.ones(STATES) if last else after[k])
        after[k - 1] /= after[k - 1].sum()
    return enter, after


def expected_counts(model: Markov, seen: np.ndarray, starts: np.ndarray, continues: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch: expected starts, moves and emissions over the sequences, some of which may continue the one before."""
    lengths = np.diff(starts)
    continues = np.zeros(len(lengths), bool) if continues is None else continues
    enter, after = edges(model, seen, starts, continues)
    order = np.argsort(-lengths, kind="stable")
    begins, active = starts[:-1][order], np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    ahead, scales = np.zeros((len(seen), STATES), "float32"), []
    state = enter[order]
    for t, n in enumerate(active):
        state = state[:n] * model.emit[seen[begins[:n] + t]]
        scales.append(state.sum(axis=1))
        state /= scales[-1][:, None]
        ahead[begins[:n] + t] = state
        state = state @ model.move
    moves, back = np.zeros((STATES, STATES)), np.ones((len(order), STATES))
    followed = np.append(continues[1:], False)[order] if len(order) else continues
    if followed.any():  # the move into the next run
        final, later = ahead[(begins + lengths[order] - 1)[followed]], after[order][followed]
        ways = later @ model.move.T
        total = (final * ways).sum(axis=1, keepdims=True)
        moves += final.T @ (later / total)
        back[followed] = ways / total
    for t in range(len(active) - 1, 0, -1):
        n, at = active[t], begins[:active[t]] + t
        later = model.emit[seen[at]] * back[:n] / scales[t][:, None]
        moves += ahead[at - 1].T @ later
        ahead[at] *= back[:n]
        back[:n] = later @ model.move.T
    if len(active):
        ahead[begins[:active[0]]] *= back[:active[0]]
    first = ahead[starts[:-1][~continues & (lengths > 0)]].sum(axis=0)
    emissions = np.column_stack([np.bincount(seen, ahead[:, k], len(model.emit)) for k in range(STATES)])
    return first, moves * model.move, emissions


def _estimate(first: np.ndarray, moves: np.ndarray, emissions: np.ndarray) -> Markov:
    share = emissions.sum(axis=1, keepdims=True) / max(emissions.sum(), 1)  # rare classes lean on the corpus
    emissions = emissions + 20 * share + 1e-3
    moves, first = moves + 0.1, first + 0.1
    return Markov(first / first.sum(), moves / moves.sum(axis=1, keepdims=True), emissions / emissions.sum(axis=0))


def _runs(starts: np.ndarray, size: int = RUN) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of runs of at most ``size`` tokens that do not cross texts, and which of them continue a text."""
    steps = np.arange(starts[-1] + 1)
    bounds = steps[((steps - np.append(np.repeat(starts[:-1], np.diff(starts)), 0)) % size == 0) | (steps == starts[-1])]
    return bounds, ~np.isin(bounds[:-1], starts)


def _baum_welch(docs: DataFrame, counts: Counts, model: Markov | None) -> Markov:
    """One round over all texts; without a model, some rounds over a single task's texts."""
    shared = docs.sparkSession.sparkContext.broadcast((counts.held, counts.own, counts.end_class, model))

    def run(batches):
        held, own, end_class, model = shared.value
        total, rounds = None, 1
        if model is None:
            rng, rounds = np.random.default_rng(5), FIRST_ROUNDS
            model = _estimate(np.ones(STATES), np.eye(STATES) * 50, rng.gamma(1.0, size=(end_class + 1, STATES)))
        parts = []
        for piece in pieces(batches):
            words = _words(piece.column("text"))
            classes, _ = _classes(words.vocabulary, held, own)
            seen, starts = _sequences(classes[words.codes], words.starts, end_class)
            parts.append((seen, *_runs(starts)))
            if rounds == 1:
                found = expected_counts(model, *parts.pop())
                total = found if total is None else tuple(a + b for a, b in zip(total, found))
        for _ in range(rounds if parts else 0):
            total = tuple(map(sum, zip(*(expected_counts(model, *part) for part in parts))))
            model = _estimate(*total)
        if total:
            rows = np.vstack([total[0][None], total[1], total[2]])
            at = np.flatnonzero(rows.any(axis=1))
            yield pa.record_batch([pa.array(at, pa.int32()), *(pa.array(rows[at, k]) for k in range(STATES))],
                                  ["at", *(f"s{k}" for k in range(STATES))])

    sums = [F.sum(f"s{k}").alias(f"s{k}") for k in range(STATES)]
    found = map_arrow(docs, ["text"], run, "at int, " + ", ".join(f"s{k} double" for k in range(STATES))).groupBy("at").agg(*sums).collect()
    rows = np.zeros((1 + STATES + counts.end_class + 1, STATES))
    for r in found:
        rows[r["at"]] = r[1:]
    return _estimate(rows[0], rows[1:1 + STATES], rows[1 + STATES:])


def train(docs: DataFrame) -> tuple[Counts, Markov]:
    """Word counts and Markov model of the ``text`` of all rows."""
    counts = count_words(docs)
    turn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    sample = docs.where(turn < min(1.0, FIRST_TEXTS / max(counts.texts, 1)) * (1 << 20)).select("text").repartition(1)  # only the sample goes to one task
    model = _baum_welch(sample, counts, None)
    for _ in range(ROUNDS):
        model = _baum_welch(docs, counts, model)
    return counts, model


def score(docs: DataFrame, counts: Counts, model: Markov) -> DataFrame:
    """Per document: tokens, known tokens, log10 probability by word counts alone, and by the model."""
    shared = docs.sparkSession.sparkContext.broadcast(
        (counts.held, counts.held_counts, counts.own, counts.end_class, counts.class_logs, model))
    room = float(np.log10(counts.tokens + 0.5 * (counts.distinct + 1)))
    texts = counts.texts

    def run(batches):
        held, held_counts, own, end_class, class_logs, model = shared.value
        for piece in pieces(batches):
            words, size = _words(piece.column("text")), piece.num_rows
            classes, at = _classes(words.vocabulary, held, own)
            logs = np.where(at >= 0, np.log10(np.append(held_counts, 0)[at] + 0.5), 0.0)
            inner = np.where(classes < own, 0.0, logs - class_logs[np.maximum(classes - own, 0)])
            codes, owner, tokens = words.codes, words.owners, words.counts + 1
            likely = forward(model, *_sequences(classes[codes], words.starts, end_class)) / np.log(10)
            known = np.bincount(owner, at[codes] >= 0, size).astype("int64") + (texts > 0)
            row, doc_id = piece.column("row"), piece.column("doc_id")
            yield pa.record_batch({
                "row": row, "doc_id": doc_id, "word": [f" {i}" for i in range(size)],  # no word holds a blank: these meet no count
                "times": np.zeros(size, "int64"), "n_tokens": tokens, "n_known": known,
                "base_score": np.bincount(owner, logs[codes], size) + np.log10(texts + 0.5) - tokens * room,
                "score": likely + np.bincount(owner, inner[codes], size)})
            rare = at[codes] < 0
            cells, times = np.unique(owner[rare].astype("int64") << 32 | codes[rare], return_counts=True)
            none, zero = np.zeros(len(cells), "int64"), np.zeros(len(cells))
            yield pa.record_batch({"row": row.take(pa.array(cells >> 32)), "doc_id": doc_id.take(pa.array(cells >> 32)), "word": words.vocabulary.take(pa.array(cells & 0xFFFFFFFF)),
                                   "times": times, "n_tokens": none, "n_known": none, "base_score": zero, "score": zero})

    docs = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))  # ids may repeat
    parts = map_arrow(docs, ["row", "doc_id", "text"], run, "row long, doc_id long, word string, times long, n_tokens long, n_known long, "
                      "base_score double, score double").join(counts.table, "word", "left")
    rest = F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)
    return parts.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("n").isNull(), 0).otherwise(F.col("times"))).alias("n_known"),
        F.sum(F.col("base_score") + rest).alias("base_score"), F.sum(F.col("score") + rest).alias("score")).drop("row")


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability, learned from the documents that are not set aside."""
    docs = read_table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 5) == 1
    counts, model = train(docs.where(~held_out))
    return score(docs, counts, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                             F.lit(counts.tokens).cast("long").alias("train_tokens"), "base_score", "score")
