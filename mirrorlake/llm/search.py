"""Ranked lexical search for a set of queries, term at a time with a limited number of accumulators.

A document's score for a query is the sum of integer weights of the query's terms it holds, damped by
the term's frequency in the document and the document's length (BM25 with k1 = 1.2, b = 0.25).

One pass counts terms and lengths over all documents.  In a second, every task indexes its documents
in blocks and searches them for all queries.  For each query the terms are taken rarest first.  A
document that holds a term gets an accumulator, as long as it can still be among the best: once the
greatest possible sum of the terms that remain is below the k-th best partial score, no more are
created, and those that exist are completed exactly.  The best found in earlier blocks count too, so
later blocks create fewer.  Each task returns its k best for each query, and these are merged.

Terms are runs of ASCII letters, digits and non-ASCII characters; only A-Z are lower-cased.  Null and
empty texts have no terms, are never found and do not count.  Repeated rows are documents of their
own.  A query without terms finds nothing; repeated queries are searched each for itself.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mirrorlake.llm.text import PIECE_BYTES, Words, map_arrow, pieces, words_of
from mirrorlake.tables import read_table

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BEST = 20
#: Queries that one pass over the documents answers; more take further passes.
QUERIES_AT_ONCE = 10_000
NOTHING = np.iinfo("int64").min


@dataclass
class Query:
    """Terms of a query, rarest first: their places in the vocabulary, and weight times repeats."""

    number: int
    item_id: int | None
    terms: np.ndarray
    weights: np.ndarray


@dataclass
class Index:
    """The documents of one block that hold a term of some query."""

    rows: np.ndarray  # row of every posting, by term
    parts: np.ndarray  # what the term adds to the row's score, before its weight
    bounds: np.ndarray  # first posting of every term
    peaks: np.ndarray  # greatest part of every term

    def postings(self, term: int) -> slice:
        return slice(self.bounds[term], self.bounds[term + 1])


def _words(texts: pa.Array) -> Words:
    return words_of(pc.ascii_lower(pc.fill_null(texts, "")), SEPARATORS)


def damped(times: np.ndarray, lengths: np.ndarray, documents: int, total: int) -> np.ndarray:
    """Frequency in a document against its length, in billionths."""
    spread = 100 - 25 + 25 * lengths * documents // max(total, 1)
    return 1_000_000_000 * times // (1000 * times + 12 * spread)


def term_counts(docs: DataFrame, vocabulary: pa.Array) -> tuple[np.ndarray, int, int]:
    """Documents that hold each term, documents with any term, and all their terms."""
    size = len(vocabulary)

    def run(batches):
        holding, documents, total = np.zeros(size, "int64"), 0, 0
        for piece in pieces(batches):
            words = _words(piece.column("text"))
            at = _places(words, vocabulary)
            held = np.unique(words.owners[at >= 0].astype("int64") * size + at[at >= 0])
            holding += np.bincount(held % max(size, 1), minlength=size)
            documents += np.count_nonzero(words.counts)
            total += len(words.codes)
        there = np.flatnonzero(holding)
        yield pa.record_batch({"term": pa.array(np.append(there, [-1, -2]), pa.int32()),
                               "n": pa.array(np.append(holding[there], [documents, total]), pa.int64())})

    found = {r["term"]: r["n"] for r in map_arrow(docs, ["text"], run, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return np.array([found.get(i, 0) for i in range(size)], "int64"), found.get(-1, 0), found.get(-2, 0)


def _places(words: Words, vocabulary: pa.Array) -> np.ndarray:
    """Place of every word in the vocabulary, -1 for others."""
    return pc.fill_null(pc.index_in(words.vocabulary, vocabulary), -1).to_numpy()[words.codes].astype("int64")


def prepared(number: int, item_id: int | None, terms: list[str], vocabulary: dict[str, int], weights: np.ndarray) -> Query:
    """A query's distinct terms by falling weight, which is by rising number of documents."""
    codes, repeats = np.unique(np.array([vocabulary[t] for t in terms], "int64"), return_counts=True)
    order = np.argsort(-weights[codes], kind="stable")
    return Query(number, item_id, codes[order], (weights[codes] * repeats)[order])


def indexed(words: Words, vocabulary: pa.Array, documents: int, total: int) -> Index:
    size, at = len(words.counts), _places(words, vocabulary)
    cells, times = np.unique(at[at >= 0] * size + words.owners[at >= 0], return_counts=True)
    rows, bounds = cells % max(size, 1), np.searchsorted(cells, np.arange(len(vocabulary) + 1) * size)
    parts, peaks = damped(times, words.counts[rows].astype("int64"), documents, total), np.zeros(len(vocabulary), "int64")
    held = np.flatnonzero(np.diff(bounds))
    if len(held):
        peaks[held] = np.maximum.reduceat(parts, bounds[held])
    return Index(rows, parts, bounds, peaks)


def accumulate(index: Index, query: Query, scores: np.ndarray, known: np.ndarray, best: int) -> np.ndarray:
    """Rows that may be among the ``best``, their whole scores left in ``scores`` (all zeros before).

    ``known`` are scores of documents found before.
    """
    survivors = np.zeros(0, "int64")
    rest = np.cumsum((query.weights * index.peaks[query.terms])[::-1])[::-1]  # most that a term and those after it can add
    for term, weight, most in zip(query.terms, query.weights, rest):
        at = index.postings(term)
        rows, parts = index.rows[at], index.parts[at] * weight
        reached = np.concatenate([known, scores[survivors]])
        if len(reached) >= best and most < np.partition(reached, -best)[-best]:
            old = scores[rows] > 0
            rows, parts = rows[old], parts[old]
            scores[rows] += parts
        else:
            new = rows[(scores[rows] == 0) & (parts > 0)]
            scores[rows] += parts
            survivors = np.concatenate([survivors, new])
    return survivors


def leading(ids: np.ndarray, scores: np.ndarray, best: int) -> np.ndarray:
    """Places of the highest scores, equal ones by id."""
    if len(scores) > best:
        enough = np.flatnonzero(scores >= np.partition(scores, -best)[-best])
    else:
        enough = np.arange(len(scores))
    return enough[np.lexsort((ids[enough], -scores[enough]))][:best]


def _search(docs: DataFrame, queries: list[tuple[int, int | None, list[str]]], best: int, block_bytes: int) -> DataFrame:
    """The ``best`` documents of every task for each (number, item_id, terms)."""
    terms = sorted({t for _, _, words in queries for t in words})
    vocabulary = pa.array(terms, pa.string())
    holding, documents, total = term_counts(docs, vocabulary)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], "int64")
    places = {t: i for i, t in enumerate(terms)}
    shared = docs.sparkSession.sparkContext.broadcast(
        (vocabulary, documents, total, [prepared(number, item, words, places, weights) for number, item, words in queries]))

    def run(batches):
        vocabulary, documents, total, prepared_queries = shared.value
        none = np.zeros(0, "int64")
        found = [(none, none)] * len(prepared_queries)
        for piece in pieces(batches, limit=block_bytes):
            words = _words(piece.column("text"))
            index, scores = indexed(words, vocabulary, documents, total), np.zeros(piece.num_rows, "int64")
            ids = pc.fill_null(piece.column("doc_id"), NOTHING).to_numpy()
            for k, query in enumerate(prepared_queries):
                known_ids, known = found[k]
                rows = accumulate(index, query, scores, known, best)
                all_ids, all_scores = np.concatenate([known_ids, ids[rows]]), np.concatenate([known, scores[rows]])
                scores[rows] = 0
                top = leading(all_ids, all_scores, best)
                found[k] = all_ids[top], all_scores[top]
        for query, (ids, known) in zip(prepared_queries, found):
            yield pa.record_batch({"number": pa.array([query.number] * len(ids), pa.int64()), "item_id": pa.array([query.item_id] * len(ids), pa.int64()),
                                   "doc_id": pa.array(ids, pa.int64(), mask=ids == NOTHING), "score": pa.array(known, pa.int64())})

    return map_arrow(docs, ["doc_id", "text"], run, "number long, item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, best: int = BEST, block_bytes: int = PIECE_BYTES) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``best`` documents for the ``text`` of each item.

    Only documents with a score above 0 are returned; equal scores rank by ``doc_id``, nulls first.
    A task indexes about ``block_bytes`` of text at once.
    """
    spark = docs.sparkSession
    results, queries = [], []

    def flush():
        if queries:
            results.append(_search(docs, queries, best, block_bytes))
            queries.clear()

    for number, row in enumerate(items.select("item_id", "text").toLocalIterator()):
        words = _words(pa.array([row["text"]], pa.string()))
        if len(words.codes):
            queries.append((number, row["item_id"], words.vocabulary.take(pa.array(words.codes)).to_pylist()))
        if len(queries) == QUERIES_AT_ONCE:
            flush()
    flush()
    if not results:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    order = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The documents most like each item of ``benchmark``."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
