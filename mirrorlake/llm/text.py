"""Columnar text helpers shared by the operators: whole Arrow batches of texts, no per-word Python.

Every operator reads texts inside ``mapInArrow`` tasks.  :func:`pieces` keeps the text held at once
small however long single texts are; :func:`words_of` turns a batch into one flat array of word
codes, so n-grams, shingles and counts become numpy arithmetic over all documents of the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE_BYTES = 8 << 20
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``limit`` bytes of ``column``; one longer text goes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype="int64")
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, stop - at)
            at = stop


@dataclass
class Words:
    """All words of a batch: text ``i`` holds ``codes[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    @property
    def owners(self) -> np.ndarray:
        """The text each word stands in."""
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, equal on all machines."""
        if not len(self.codes):
            return np.zeros(0, "uint64")
        return hash_strings(self.vocabulary)[self.codes]


def hash_strings(values: pa.Array) -> np.ndarray:
    return pd.util.hash_array(np.array(values.to_pylist(), dtype=object)) if len(values) else np.zeros(0, "uint64")


def words_of(texts: pa.Array, separators: str | None = None) -> Words:
    """Words between runs of ASCII white space, or of ``separators`` (an RE2 pattern). Null is empty."""
    filled = pc.fill_null(texts, "")
    split = (pc.ascii_split_whitespace(filled) if separators is None
             else pc.split_pattern_regex(filled, pattern=separators))
    return flat_words(split)


def flat_words(split: pa.ListArray) -> Words:
    """The non-empty strings of every list."""
    values, bounds = split.flatten(), split.offsets.to_numpy().astype("int64")
    bounds = bounds - bounds[0]
    full = pc.greater(pc.binary_length(values), 0)
    starts = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False), dtype="int64")])[bounds]
    encoded = pc.dictionary_encode(values.filter(full))
    return Words(starts, encoded.indices.to_numpy(), encoded.dictionary)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread hash bits evenly, so that high and low bits of sums of products are usable alone."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (owner, hash) pairs of runs of ``size`` words, sorted; a shorter text is one run."""
    hashes, owner, n = words.hashes(), words.owners, words.counts
    if not len(hashes):
        return np.zeros(0, "int64"), np.zeros(0, "uint64")
    offset = np.arange(len(hashes)) - np.repeat(words.starts[:-1], n)
    first = offset + size <= np.repeat(n, n)
    total = hashes.copy()
    for k in range(1, size):  # Horner's rule over the following words of the same text
        total *= GOLDEN
        total[:-k] += hashes[k:]
    keys, owners = [mix(total[first])], [owner[first]]
    short = np.flatnonzero((n > 0) & (n < size))
    if len(short):
        whole = n[short].astype("uint64")
        for k in range(size - 1):
            there = k < n[short]
            whole[there] = whole[there] * GOLDEN + hashes[words.starts[short][there] + k]
        keys.append(mix(whole))
        owners.append(short)
    keys, owners = np.concatenate(keys), np.concatenate(owners)
    order = np.lexsort((keys, owners))
    keys, owners = keys[order], owners[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1]))
    return owners[new], keys[new]


def fold(column: Column, parts: int) -> Column:
    """Remainder of a document id's CRC, the fixed way to set documents aside for tests."""
    return F.crc32(column.cast("string")) % parts


def map_arrow(df: DataFrame, columns: list[str], function, schema: str) -> DataFrame:
    """``function(batches)`` over only the named columns, so clashing extra columns never matter."""
    return df.select(*columns).mapInArrow(function, schema)
