"""Token totals for every context limit, from an exact histogram of encoded lengths.

Documents are counted by their number of tokens.  Sums over all longer lengths then tell, for any
limit L, how many documents exceed it and how many tokens remain when each is cut at L; quantiles
are read off the same counts.  Only the histogram is ever summed in order, in blocks of lengths.

Null and empty texts have length 0.  An empty table gives no rows.  Repeated rows count each time.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mirrorlake.llm.encoding import PATTERN, default_ranks, read_ranks
from mirrorlake.llm.text import map_arrow, pieces
from mirrorlake.plans.lineage import cut
from mirrorlake.tables import read_table

BLOCK = 1024


def encoded_lengths(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``n_tokens`` of every row's whole ``text``."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))

    def run(batches):
        import tiktoken

        encoding = tiktoken.Encoding("lengths", pat_str=PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        for piece in pieces(batches):
            texts = pc.fill_null(piece.column("text"), "").to_pylist()
            yield pa.record_batch({"n_tokens": pa.array((len(encoding.encode_ordinary(t)) for t in texts), pa.int64())})

    return map_arrow(docs, ["text"], run, "n_tokens long")


def length_totals(lengths: DataFrame) -> DataFrame:
    """For every length that occurs, as context limit: documents and tokens beyond, kept and cut.

    ``n_docs`` have exactly this length and ``n_longer`` more; ``share_within`` of all documents fit
    in the limit, so a quantile q is the first row with ``share_within >= q``.  ``tokens_kept`` is
    the total when every document is cut at the limit, ``tokens_cut`` the rest.
    """
    histogram = lengths.groupBy(F.col("n_tokens").alias("context_limit")).agg(F.count("*").alias("n_docs"))
    histogram = cut(histogram.withColumn("block", F.floor(F.col("context_limit") / BLOCK)))  # used twice, made once
    tokens = F.col("context_limit") * F.col("n_docs")
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = histogram.groupBy("block").agg(F.sum("n_docs").alias("d"), F.sum(tokens).alias("t")).select(
        "block", *(F.coalesce(F.sum(c).over(later), F.lit(0)).alias(f"later_{c}") for c in "dt"),
        *(F.sum(c).over(everything).alias(f"all_{c}") for c in "dt"))
    longer = Window.partitionBy("block").orderBy(F.desc("context_limit")).rowsBetween(Window.unboundedPreceding, -1)
    beyond = lambda value, rest: F.coalesce(F.sum(value).over(longer), F.lit(0)) + F.col(rest)
    return (histogram.join(blocks, "block")
            .withColumn("n_longer", beyond(F.col("n_docs"), "later_d"))
            .withColumn("tokens_longer", beyond(tokens, "later_t"))
            .withColumn("tokens_cut", F.col("tokens_longer") - F.col("n_longer") * F.col("context_limit"))
            .select("context_limit", "n_docs", "n_longer", (1 - F.col("n_longer") / F.col("all_d")).alias("share_within"),
                    "tokens_longer", (F.col("all_t") - F.col("tokens_cut")).alias("tokens_kept"), "tokens_cut",
                    F.col("all_t").alias("tokens_total")))


def token_totals(spark: SparkSession, folder: str, ranks_file: str | None = None) -> DataFrame:
    """Token totals of ``documents`` for every context limit."""
    ranks_file = ranks_file or default_ranks()
    return length_totals(encoded_lengths(read_table(spark, folder, "documents"), ranks_file))
