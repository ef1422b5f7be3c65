"""Document fingerprints: bottom-k sketches of shingle hashes.

A fingerprint holds the ``SIZE`` smallest distinct 64-bit hashes of a text's shingles (runs of
``SHINGLE`` characters; a shorter text is one shingle).  Fingerprints of parts merge into that of the
whole.  Two of them estimate resemblance and containment, and one estimates its number of distinct
shingles; below ``SIZE`` shingles all three are exact.  Written as text, it is the Base64 of the hashes
in rising order.

Null and empty texts have the empty fingerprint, which is like nothing but another empty one.
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from mirrorlake.llm.text import GOLDEN, map_arrow, mix, pieces
from mirrorlake.tables import read_table

SHINGLE = 12
SIZE = 128
SPACE = 2.0 ** 64


def sketch(text: str, size: int = SIZE) -> np.ndarray:
    """The smallest distinct shingle hashes of one text, in rising order."""
    if not text:
        return np.zeros(0, "uint64")
    one = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype("uint64")
    power = [GOLDEN]  # runs of 1, 2, 4 and 8 characters; 8 and 4 make the 12 of a shingle
    runs = [one]
    with np.errstate(over="ignore"):
        for width in (1, 2, 4):
            runs.append(runs[-1][:-width] * power[-1] + runs[-1][width:])
            power.append(power[-1] * power[-1])
        if len(text) >= SHINGLE:
            h = mix(runs[3][:-4] * power[2] + runs[2][8:])
        else:
            h = mix(np.array([len(text) + sum(int(c) * int(GOLDEN) ** (k + 1) for k, c in enumerate(one)) & (2 ** 64 - 1)], "uint64"))
    if len(h) > 4 * size:  # most hashes are far too large
        small = np.unique(h[h < np.uint64(3 * size / len(h) * SPACE)])
        if len(small) >= size:
            return small[:size]
    return np.unique(h)[:size]


def merged(sketches: list[np.ndarray], size: int = SIZE) -> np.ndarray:
    """Fingerprint of all parts together."""
    return np.unique(np.concatenate([*sketches, np.zeros(0, "uint64")]))[:size]


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the shingles of both texts that are in each."""
    union = merged([a, b], size)
    if not len(union):
        return 1.0
    return float((np.isin(union, a, assume_unique=True) & np.isin(union, b, assume_unique=True)).mean())


def distinct_shingles(a: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of distinct shingles."""
    return float(len(a)) if len(a) < size else (size - 1) * SPACE / float(a[-1])


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the first text's shingles that the second has."""
    if not len(a):
        return 1.0
    union = distinct_shingles(merged([a, b], size), size)
    return min(1.0, resemblance(a, b, size) * union / distinct_shingles(a, size))


def to_text(a: np.ndarray) -> str:
    return base64.b64encode(a.tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), "uint64")


def fingerprints_by(docs: DataFrame, key: str) -> DataFrame:
    """One fingerprint for all texts of each ``key``; every task merges its own rows before the shuffle."""

    def run(batches):
        parts: dict = {}
        for batch in batches:
            for value, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                parts[value] = merged([parts.get(value, np.zeros(0, "uint64")), sketch(text)])
        yield pa.record_batch({"key": pa.array(parts, pa.string()), "fingerprint": [to_text(p) for p in parts.values()]})

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"key": rows["key"][:1], "fingerprint": [to_text(merged(list(map(from_text, rows["fingerprint"]))))]})

    schema = "key string, fingerprint string"
    keyed = docs.select(F.col(key).cast("string").alias("key"), "text")
    return map_arrow(keyed, ["key", "text"], run, schema).groupBy("key").applyInPandas(join, schema).withColumnRenamed("key", key)


def in_order_with_next(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` dealt by ranges of ids and sorted in each; ``tail`` marks the next range's first row.

    Each range is one partition and holds all that its rows' successors need, so texts move only once.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select("doc_id")
    bounds = np.unique(ids.approxQuantile("doc_id", [k / parts for k in range(1, parts)], 0.1 / parts) if parts > 1 else [])

    @pandas_udf("int")
    def part_of(doc_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, doc_id.to_numpy(), side="right"))

    part = part_of("doc_id").alias("part")
    first = ids.select("doc_id", part).groupBy("part").agg(F.min("doc_id").alias("doc_id"))
    before = F.coalesce(F.lag("part").over(Window.orderBy("part")), F.max("part").over(Window.orderBy(F.desc("part"))))
    tails = F.broadcast(first.select("doc_id", before.alias("before")))  # a row for each partition
    own = F.struct(part_of("doc_id").alias("part"), F.lit(False).alias("tail"))
    also = F.struct(F.col("before").alias("part"), F.lit(True).alias("tail"))
    copies = F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, also))
    return (docs.select("doc_id", "text").join(tails, "doc_id", "left").select("doc_id", "text", F.inline(copies))
            .repartitionById(parts, F.col("part")).sortWithinPartitions("part", "tail", "doc_id"))


def edited_by_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text, and of it with its second half replaced by the start of the next text.

    The next text is that of the next higher ``doc_id``; the first follows the last.
    """

    def run(batches):
        held = None  # the row that still waits for its successor, with its fingerprint
        for batch in pieces(batches):
            out = []
            for doc_id, text, tail in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "tail"))):
                text = text or ""
                own = sketch(text)
                if held:
                    last_id, last, last_sketch = held
                    half = len(last) // 2
                    edited = last[:len(last) - half] + text[:half]
                    changed = sketch(edited)
                    out.append((last_id, len(last), edited, to_text(last_sketch), to_text(changed),
                                resemblance(last_sketch, changed), resemblance(last_sketch, own)))
                held = None if tail else (doc_id, text, own)
            if out:
                yield pa.record_batch([pa.array(column) for column in zip(*out)], names)

    names = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    return map_arrow(in_order_with_next(docs), ["doc_id", "text", "tail"], run, "doc_id long, n_chars long, edited string, "
                     "fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint beside that of its edited text, with their likeness."""
    found = edited_by_next(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                        "edited_fingerprint", "near_edited", "near_next")
