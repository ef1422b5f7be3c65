"""Joins that stay balanced when one key carries a large share of the rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SALT_BUCKETS = 8
# Rows of the first side of a product join that one task takes.
PRODUCT_ROWS = 500


def salt_buckets(spark) -> int:
    return int(spark.conf.get("mirrorlake.join.saltBuckets", str(DEFAULT_SALT_BUCKETS)))


def salted_join(big: DataFrame, small: DataFrame, keys: list[str], how: str = "inner",
                buckets: int | None = None) -> DataFrame:
    """Equi-join ``big`` (skewed) to ``small`` on ``keys``, spreading each key over ``buckets`` tasks.

    Each big row gets a salt from a hash of its own values, so a retried task recomputes the
    same salt; the small side is replicated once per salt.  Inner and left joins keep their
    meaning because every big row meets exactly one copy of each matching small row.  AQE may
    still turn the join into a broadcast when the small side is measured small at run time.
    """
    n = buckets or salt_buckets(big.sparkSession)
    if n <= 1:
        return big.join(small, keys, how)
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*big.columns), F.lit(n)).cast("int"))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    return salted_big.join(salted_small, keys + ["_salt"], how).drop("_salt")


def product_join(first: DataFrame, second: DataFrame, key: str, rows: int = PRODUCT_ROWS) -> DataFrame:
    """Inner equi-join of two short tables with few keys, whose result is far longer than both.

    Its work grows with the pairs of a key, so tasks are not planned by the size of the inputs: blocks of
    about ``rows`` rows of ``first`` each meet the rows of ``second`` with their key, in as many tasks
    as there are blocks.  A task's share then grows no faster than ``second``.
    """
    blocks = first.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / rows).cast("int").alias("_blocks"))
    n = blocks.agg(F.sum("_blocks")).first()[0] or 1
    on = [key, "_block"]
    left = first.join(blocks, key).withColumn("_block", F.pmod(F.xxhash64(*first.columns), "_blocks").cast("int")).drop("_blocks")
    right = second.join(blocks, key).withColumn("_block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))).drop("_blocks")
    return left.repartition(n, *on).join(right.repartition(n, *on), on).drop("_block")
