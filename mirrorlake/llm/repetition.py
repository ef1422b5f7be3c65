"""Periodic runs of words, found online by dyadic square catchers, and texts without the repeats.

A run is a stretch of consecutive words that repeats with a smallest period q, is at least
``LEAST_WORDS`` and ``LEAST_PERIODS`` * q long, and cannot be extended by a neighbouring word.

Whenever 8, 16, 32, ... words are complete, they form a block, and a catcher watches for them.  Each
appended word ends a new suffix of every block length L; the suffix is compared with the latest block
that is complete before it begins, so a catcher sees distances from L up to 2L (that of the smallest
blocks sees all shorter ones too).  A suffix equal to the block, q words later, is part of a square or
of something longer, and every run contains such a block.  Catches that follow each other at the same
distance merge, their ends are extended word by word, and what is long enough is a run.  A catch
inside a run of a shorter period says nothing new and is dropped, so time grows with n log n however
repetitive a text is.  The comparisons of all words of a batch of texts are done at once.

Words are runs of anything but ASCII white space.  Null, empty and blank texts have no words and no
runs.  Repeated rows each give their row; a very long text is handled alone, whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from mirrorlake.llm.text import GOLDEN, map_arrow, mix, pieces, words_of

LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Words of the smallest blocks; every run holds one whose repeat is in the run as well.
SMALLEST = 8
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def catches(suffix: np.ndarray, offset: np.ndarray, room: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(block, distance) wherever the ``size`` words from some place on equal the block watched there.

    ``suffix`` holds a hash of the words from each place on, ``offset`` and ``room`` the words of the
    same text before and from it on.
    """
    here = np.arange(len(suffix))
    block = here - offset % size
    watched = [(block - size, offset >= size)]
    if size == SMALLEST:
        watched.append((block, block < here))
    found = []
    for block, known in watched:
        at = np.flatnonzero(known & (room >= size) & (suffix == suffix[block]))
        found.append((block[at], at - block[at]))
    blocks, distances = map(np.concatenate, zip(*found))
    return blocks, distances


def extended(codes: np.ndarray, first: int, last: int, period: int, low: int, high: int, size: int) -> tuple[int, int]:
    """The whole stretch with ``period`` around the words from ``first`` to ``last``, within its text."""
    back = codes[max(low, first - size):first] != codes[max(low, first - size) + period:first + period]
    ahead = codes[last:min(high - period, last + size)] != codes[last + period:min(high, last + size + period)]
    begin = first - (int(back[::-1].argmax()) if back.any() else len(back))
    end = last + (int(ahead.argmax()) if ahead.any() else len(ahead))
    return begin, end + period


def find_runs(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs, places counted over all texts, in order of start and period.

    Text ``i`` has the word codes ``codes[starts[i]:starts[i + 1]]``.
    """
    lengths, size = np.diff(starts), SMALLEST
    suffix, found = mix((codes.astype("uint64") + np.uint64(1)) * GOLDEN), [np.zeros((0, 3), "int64")]
    low = starts[:-1]
    for half in (1, 2, 4):
        suffix = _doubled(suffix, half)
    where = np.arange(len(codes))
    while True:
        long = lengths >= (LEAST_WORDS if size == SMALLEST else LEAST_PERIODS * size)
        keep = np.repeat(long, lengths)
        suffix, where, lengths, low = suffix[keep], where[keep], lengths[long], low[long]
        if not len(where):
            break
        before = np.cumsum(lengths) - lengths
        offset = np.arange(len(where)) - np.repeat(before, lengths)
        blocks, periods = catches(suffix, offset, np.repeat(lengths, lengths) - offset, size)
        blocks = where[blocks]
        known = np.vstack(found)  # runs of shorter periods: drop what lies within one of them
        known = known[np.argsort(known[:, 0], kind="stable")]
        reach = np.append(0, np.maximum.accumulate(known[:, 0] + known[:, 1]))
        new = blocks + periods + size > reach[np.searchsorted(known[:, 0], blocks, side="right")]
        blocks, periods = blocks[new], periods[new]
        order = np.lexsort((blocks, periods))
        blocks, periods = blocks[order], periods[order]
        text = np.searchsorted(low, blocks, side="right") - 1
        same = (np.diff(blocks) == size) & (np.diff(periods) == 0) & (np.diff(text) == 0)
        heads, tails = np.flatnonzero(np.append(True, ~same)), np.flatnonzero(np.append(~same, True))
        runs = []
        for head, tail in zip(heads, tails) if len(blocks) else ():
            period, begin = int(periods[head]), int(low[text[head]])
            start, end = extended(codes, int(blocks[head]), int(blocks[tail]) + size, period, begin, begin + int(lengths[text[head]]), size)
            if end - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
                runs.append((start, end - start, period))
        if runs:  # multiples of the smallest period give the same stretch
            runs = np.array(sorted(runs), "int64")
            found.append(runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))])
        suffix = _doubled(suffix, size)
        size *= 2
    runs = np.vstack(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _doubled(suffix: np.ndarray, size: int) -> np.ndarray:
    """Hashes of twice as many words from each place on."""
    both = suffix * GOLDEN
    both[:-size] += suffix[size:]
    return mix(both)


def collapse(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``runs`` of its words by start and period, and ``collapsed``: the text with each run's first period only.

    ``collapsed`` joins the words left by single blanks.
    """

    def run(batches):
        for piece in pieces(batches):
            words = words_of(piece.column("text"))
            found = find_runs(words.codes, words.starts)
            text = np.searchsorted(words.starts, found[:, 0], side="right") - 1
            bounds = np.searchsorted(text, np.arange(piece.num_rows + 1))
            change = np.zeros(len(words.codes) + 1, "int64")
            np.add.at(change, found[:, 0] + found[:, 2], 1)
            np.add.at(change, found[:, 0] + found[:, 1], -1)
            kept = np.cumsum(change)[:-1] == 0
            left = np.append(0, np.cumsum(kept))[words.starts]
            lists = pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.vocabulary.take(pa.array(words.codes[kept])))
            runs = pa.StructArray.from_arrays([found[:, 0] - words.starts[text], found[:, 1], found[:, 2]], fields=list(RUN_TYPE))
            yield pa.record_batch({"doc_id": piece.column("doc_id"), "runs": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs),
                                   "collapsed": pc.binary_join(lists, " ")})

    return map_arrow(docs, ["doc_id", "text"], run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
