"""Benchmark decontamination by spaced seeds, in DataFrame operations alone.

A seed is the hash of some words of a short span; ``MASKS`` tell which positions count, so a replaced
word leaves the seeds intact whose masks ignore it.  Seeds at every position of every document are
looked up among the seeds of all benchmark items.  Around a hit, document and item are compared word
by word on the hit's alignment: an equal word counts one, another takes a penalty, and the best stretch
must reach an overlap that both grow with the item's length.  Documents are compared in blocks of
words, each hit with its own, so time grows with a text's length however often it repeats itself.

An item of fewer words than a span has one seed, of all its words, and is found word for word.  Words
are runs of letters and digits in lower case.  Null and empty texts, and items of fewer than
``LEAST_WORDS`` words, which stand in many texts by chance, match nothing.  Repeated rows are reported once
for each (document, item).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorlake.plans.lineage import cut
from mirrorlake.tables import read_table

#: Positions with 1 count. Any two words that may be replaced are ignored together by one of them.
MASKS = ["11101100101", "11010011011", "10110110110"]
SPAN = len(MASKS[0])
LEAST_WORDS = 5
#: The overlap that long items must reach; others half their words.
LEAST_OVERLAP = 10
#: Words of a document's blocks.
BLOCK = 256
#: Seeds of the benchmark, or hits of them, that are sent to every task; more are joined by shuffles.
BROADCAST_SEEDS = 1_000_000


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def seeds(rows: DataFrame, key: str, whole: list[int]) -> DataFrame:
    """(``key``, ``at``, ``seed``) of every seed of every text; ``whole`` are lengths of short items to look for.

    The word hashes are used and dropped inside one compiled stage, so a long text's array is never
    copied for each of its positions.
    """
    hashed = rows.select(key, F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("hashes"))
    masks = MASKS + ["1" * n for n in whole]
    least = min(map(len, masks))
    placed = hashed.where(F.size("hashes") >= least).select(key, "hashes", F.explode(F.sequence(F.lit(0), F.size("hashes") - least)).alias("at"))
    masked = [F.xxhash64(F.lit(k if k < len(MASKS) else -len(mask)), *(F.get("hashes", F.col("at") + i) for i, bit in enumerate(mask) if bit == "1"))
              for k, mask in enumerate(masks)]
    if whole:  # a span that reaches over the end has no seed
        masked = [F.when(F.size("hashes") - F.col("at") >= len(mask), seed) for mask, seed in zip(masks, masked)]
    return placed.select(key, "at", F.explode(F.array(*masked)).alias("seed")).where("seed IS NOT NULL")


def best_stretch(left: Column, right: Column, penalty: Column) -> Column:
    """Equal words less penalties in the best common stretch of two aligned word arrays."""
    worth = F.zip_with(left, right, lambda a, b: F.when(a == b, 1).otherwise(-penalty))
    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("best"))

    def step(state: Column, value: Column) -> Column:
        now = F.greatest(F.lit(0), state["now"] + value)
        return F.struct(now.alias("now"), F.greatest(state["best"], now).alias("best"))

    return F.aggregate(worth, start, step, lambda state: state["best"])


def blocks(docs: DataFrame, longest: int) -> DataFrame:
    """(``doc_id``, ``block``, ``words``): each block with so many words after it that any item from its words on lies inside."""
    split = docs.select("doc_id", words(F.col("text")).alias("all")).where(F.size("all") > 0)
    parts = F.transform(F.sequence(F.lit(0), F.floor((F.size("all") - 1) / BLOCK).cast("int")), lambda b: F.struct(
        b.alias("block"), F.slice("all", b * BLOCK + 1, F.lit(BLOCK + longest)).alias("words")))
    return split.select("doc_id", F.inline(parts))


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(``doc_id``, ``item_id``) of every document that holds part of an item, with the ``overlap`` found."""
    items = benchmark.select("item_id", "text", words(F.col("text")).alias("item")).where(F.size("item") >= LEAST_WORDS)
    lengths = {r["n"] for r in items.groupBy(F.least(F.size("item"), F.lit(SPAN)).alias("n")).count().collect()} - {SPAN}
    longest = items.agg(F.max(F.size("item"))).first()[0] or 0
    wanted = seeds(items.where(F.size("item") >= SPAN), "item_id", []).withColumnRenamed("at", "item_at")
    for n in sorted(lengths):
        short = seeds(items.where(F.size("item") == n), "item_id", [n]).withColumnRenamed("at", "item_at")
        wanted = wanted.unionByName(short)
    if wanted.count() <= BROADCAST_SEEDS:
        wanted = F.broadcast(wanted)
    first = F.greatest("shift", F.lit(0))
    hits = cut(seeds(docs, "doc_id", sorted(lengths)).join(wanted, "seed")
               .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
               .withColumn("block", F.floor(first / BLOCK).cast("int")))
    hit = hits.select("doc_id").distinct()
    if hits.count() <= BROADCAST_SEEDS:
        hits, hit = F.broadcast(hits), F.broadcast(hit)
    aligned = blocks(docs.join(hit, "doc_id", "left_semi"), longest).join(hits, ["doc_id", "block"]).join(items.select("item_id", "item"), "item_id")
    size = F.size("item")
    overlap = best_stretch(F.slice("words", first - F.col("block") * BLOCK + 1, size),
                           F.slice("item", F.greatest(-F.col("shift"), F.lit(0)) + 1, size), F.when(size > 2 * LEAST_OVERLAP, 2).otherwise(1))
    enough = F.least(F.lit(LEAST_OVERLAP), F.ceil(size / 2))
    return (aligned.select("doc_id", "item_id", overlap.alias("overlap"), enough.alias("enough")).where("overlap >= enough")
            .groupBy("doc_id", "item_id").agg(F.max("overlap").alias("overlap")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in ``documents``."""
    return leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
