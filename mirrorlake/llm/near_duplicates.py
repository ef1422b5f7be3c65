"""Near-duplicate documents by SetSketch registers, verified on their full shingle sets.

A document's set is its distinct 5-word shingles.  A register keeps the least of one exponential hash
over the set, as a truncated logarithm (one byte): registers of parts merge by maximum, and equal
registers become likelier the more two sets share.

1. Documents with the same set become one member, named after the smallest id.
2. Members that agree on a band of registers share a bucket.  All that share buckets with the same
   smallest member form a group, so two similar members always meet in one.
3. Within a group, the counts of larger, equal and smaller registers and the known set sizes give the
   likeliest similarity of two members.  Pairs that may reach the threshold are compared exactly,
   likeliest first, and only while they are not connected yet.  Groups are cut into blocks of bounded
   size, each pair of blocks a task of its own, and return links that span what they connect.
4. Links join to components, named after their smallest id.

A pair at the threshold shares no band with a chance below one in a hundred million at 85 per cent, and
two in a million at 80.  Null, empty and
blank texts have the empty set and link with nothing.  Texts under five words are one shingle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorlake.llm.components import components
from mirrorlake.llm.text import PIECE_BYTES, map_arrow, mix, pieces, shingles, words_of
from mirrorlake.plans.lineage import cut
from mirrorlake.tables import read_table

WORDS = 5
THRESHOLD = 85
REGISTERS, BAND, BANDS = 512, 5, 32
#: Base of the exponential spacing of register values.
BASE = 1.08
#: Shingles of a block of members that one task holds.
BLOCK = 400_000
_FACTORS = (mix(np.arange(1, REGISTERS + 1, dtype="uint64") * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype("uint32") | np.uint32(1)


def document_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, shingle hash) pairs of a batch, sorted."""
    return shingles(words_of(pc.ascii_lower(pc.fill_null(texts, ""))), WORDS)


def registers(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of ``REGISTERS`` bytes for each set; sets begin at ``starts`` and are not empty."""
    found = np.empty((len(starts), REGISTERS), "uint8")
    low, high = hashes.astype("uint32"), (hashes >> np.uint64(32)).astype("uint32") | np.uint32(1)
    for k, factor in enumerate(_FACTORS):
        x = (low + high * np.uint32(k)) * factor
        x ^= x >> np.uint32(15)
        least = np.minimum.reduceat(x * np.uint32(0x2C1B3C6D), starts)
        waiting = -np.log1p(-(least + 0.5) / 2.0 ** 32)  # exponential, the smaller the larger the set
        found[:, k] = np.clip(np.floor(40 - np.log(waiting) / np.log(BASE)), 0, 255)
    return found


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (equal for equal sets) and ``registers`` of every row."""

    def run(batches):
        for piece in pieces(batches, limit=PIECE_BYTES // 4):
            owner, hashes = document_sets(piece.column("text"))
            counts = np.bincount(owner, minlength=piece.num_rows)
            full = np.flatnonzero(counts)
            starts = np.searchsorted(owner, full)
            names, rows = np.full(piece.num_rows, None, object), np.full(piece.num_rows, None, object)
            if len(full):
                sums = np.column_stack([np.add.reduceat(hashes, starts), np.add.reduceat(mix(hashes), starts)])
                names[full] = [s.tobytes() for s in sums]
                rows[full] = [r.tobytes() for r in registers(hashes, starts)]
            yield pa.record_batch({"doc_id": piece.column("doc_id"), "n_shingles": pa.array(counts, pa.int64()),
                                   "set_id": pa.array(names, pa.binary()), "registers": pa.array(rows, pa.binary())})

    return map_arrow(docs, ["doc_id", "text"], run, "doc_id long, n_shingles long, set_id binary, registers binary")


def groups(members: DataFrame) -> DataFrame:
    """(``leader``, ``member``) for all members that share a bucket with the leader, itself included."""
    band = lambda k: F.xxhash64(F.lit(k), F.substring("registers", k * BAND + 1, BAND))
    keys = members.select("member", F.explode(F.array(*map(band, range(BANDS)))).alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.min("member").alias("leader"), F.max("member").alias("last")).where("leader < last")
    return keys.join(shared.drop("last"), "bucket").select("leader", "member").distinct()


def likeliest_similarity(larger: np.ndarray, equal: np.ndarray, size: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Maximum likelihood estimate of the resemblance of sets of known sizes.

    ``larger`` and ``equal`` count the registers in which the first set is above or level.
    """
    grid = np.linspace(0.5, 1, 101)[:, None]
    u, v = size / (size + other), other / (size + other)
    j = np.minimum(grid, np.minimum(u / v, v / u))
    above = lambda x: -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)
    up, down = above(u - v * j), above(v - u * j)
    log = lambda x: np.log(np.maximum(x, 1e-12))
    fit = larger * log(up) + (REGISTERS - larger - equal) * log(down) + equal * log(1 - up - down)
    return np.take_along_axis(j, fit.argmax(axis=0)[None], 0)[0]


def spanning_links(member: np.ndarray, rows: np.ndarray, sets: list[np.ndarray], threshold: int) -> list[tuple[int, int]]:
    """Links that connect the members of a block as all their exact links would."""
    size = np.array(list(map(len, sets)))
    first, second, likely = [], [], []
    margin = max(0.08, 5 * np.sqrt(threshold / 100 * (1 - threshold / 100) / REGISTERS))  # five standard errors
    for i in range(len(member) - 1):
        near = i + 1 + np.flatnonzero(np.minimum(size[i + 1:], size[i]) * 100 >= threshold * np.maximum(size[i + 1:], size[i]))
        equal = np.count_nonzero(rows[near] == rows[i], axis=1)
        near, equal = near[equal >= 0.7 * REGISTERS], equal[equal >= 0.7 * REGISTERS]
        if len(near):
            larger = np.count_nonzero(rows[i] > rows[near], axis=1)
            estimate = likeliest_similarity(larger, equal, np.full(len(near), size[i]), size[near])
            kept = estimate >= threshold / 100 - margin
            first.append(np.full(kept.sum(), i))
            second.append(near[kept])
            likely.append(estimate[kept])
    if not first:
        return []
    first, second, order = np.concatenate(first), np.concatenate(second), np.argsort(-np.concatenate(likely), kind="stable")
    parent, links = list(range(len(member))), []

    def root(k: int) -> int:
        while parent[k] != k:
            parent[k] = k = parent[parent[k]]
        return k

    for a, b in zip(first[order].tolist(), second[order].tolist()):
        if (top := root(a)) != (other := root(b)):
            both = np.concatenate([sets[a], sets[b]])
            both.sort()
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            if 100 * common >= threshold * (len(both) - common):
                parent[other] = top
                links.append((int(member[a]), int(member[b])))
    return links


def links(docs: DataFrame, members: DataFrame, threshold: int) -> DataFrame:
    """Verified links (``a``, ``b``) that connect all members whose sets reach ``threshold`` per cent."""
    grouped = cut(groups(members))
    sizes = grouped.join(members.select("member", "n_shingles"), "member").groupBy("leader").agg(
        F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int")
    pairs = F.when(F.col("blocks") == 1, F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))).otherwise(
        F.transform(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: k != own),
                    lambda k: F.struct(F.least(k, own).alias("i"), F.greatest(k, own).alias("j"))))
    texts = docs.select(F.col("doc_id").alias("member"), "text").join(members.select("member", "registers"), "member")
    tasks = grouped.join(sizes, "leader").select("leader", "member", F.inline(pairs)).join(texts, "member")

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("member")
        owner, hashes = document_sets(pa.array(rows["text"], pa.string()))
        sets = np.split(hashes, np.searchsorted(owner, np.arange(1, len(rows))))
        sketch = np.frombuffer(b"".join(rows["registers"]), "uint8").reshape(len(rows), REGISTERS)
        return pd.DataFrame(spanning_links(rows["member"].to_numpy(), sketch, sets, threshold), columns=["a", "b"], dtype="int64")

    return tasks.groupBy("leader", "i", "j").applyInPandas(run, "a long, b long")


def near_duplicates(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable by links) and ``kept``."""
    docs = docs.select("doc_id", "text")
    signed = cut(signatures(docs))
    members = signed.where("set_id IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("member"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers"))
    members = cut(members)
    joined = components(links(docs, members, threshold))
    named = members.join(joined, members["member"] == joined["node"], "left").select(
        "set_id", F.coalesce("component", "member").alias("component_id"))
    found = signed.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def one_of_each(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, all columns, with one document of each component: that of the smallest id.

    Repeated rows of one id are reduced to one; rows without an id cannot be named and stay.
    """
    repeated = docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    others = docs.join(repeated, "doc_id", "left_anti").unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return others.join(near_duplicates(docs, threshold).where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
