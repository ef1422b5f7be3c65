"""Replaying the query log through read-through refreshes, without a per-statement loop.

A statement at time ``t`` that reads mirror id ``i`` refreshes it when ``i`` is stale at
``now = t`` given its current last stamp ``S``; the refresh sets ``S`` to ``t`` cut to seconds.
With every schedule of ``i`` valid, stale means ``C(t) > S`` where ``C(t)`` is the latest cutoff
of any of its schedules before ``t``.  ``C`` only steps at cutoffs, and a refresh at ``t > C``
leaves ``S >= C``, so within one cutoff period only the period's first read can refresh.  That
first read refreshes unless

* the id was never refreshed in the replay and its initial stamp is valid and not before ``C``;
* or the previous period's first read refreshed at exactly this period's cutoff, which makes
  ``S == C`` (a stamp equal to the cutoff is fresh).

The second rule chains only through reads landing exactly on cutoffs, so the decisions of a run
of such links alternate, which a running window over the periods of one id expresses.  Reads
are first reduced to one row per (id, period) by a grouped aggregate, so the window sees one row
per cutoff period of the id however many statements read it.  An id with a schedule that cannot
be evaluated is stale at every read and needs no window at all.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mirrorlake.functions.schedule import previous_cutoff
from mirrorlake.functions.stamps import parse_stamp
from mirrorlake.operators.freshness import latest_refresh
from mirrorlake.operators.reads import statement_reads
from mirrorlake.plans.joins import salted_join


def read_times(statements: DataFrame, mirrors: DataFrame) -> DataFrame:
    """Distinct (table_id, t): a statement submitted at ``t`` reads the mirror id."""
    return statement_reads(statements, mirrors, "submitted_at").select("table_id", F.col("submitted_at").alias("t")).distinct()


def workload_replay(statements: DataFrame, mirrors: DataFrame, refresh_log: DataFrame) -> DataFrame:
    """Every refresh replaying the query log in time order would cause: (table_id, refreshed_at)."""
    # A typed hour of 24 or more can put the latest cutoff after the read: no cutoff counts then.
    no_cutoff = F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")
    reads = read_times(statements, mirrors)
    schedules = mirrors.select("table_id", "etl_hour", "etl_minutes").distinct()
    with_cutoff = salted_join(reads, schedules, ["table_id"]).withColumn(
        "c", previous_cutoff(F.col("t"), F.col("etl_hour"), F.col("etl_minutes"))).withColumn(
        "c", F.when(F.col("c") > F.col("t"), no_cutoff).otherwise(F.col("c")))
    per_read = with_cutoff.groupBy("table_id", "t").agg(
        F.max(F.col("c").isNull()).alias("bad"), F.max("c").alias("c"))

    always = per_read.filter("bad").select("table_id", F.col("t").alias("refreshed_at"))

    periods = (
        per_read.filter(~F.col("bad"))
        .groupBy("table_id", "c").agg(F.min("t").alias("f"))
    )
    # Before any cutoff only the very first read can refresh, and only an id never refreshed.
    opening = F.min("f").over(Window.partitionBy("table_id"))
    periods = periods.withColumn("opening", opening).where((F.col("c") != no_cutoff) | (F.col("f") == F.col("opening")))
    initial = latest_refresh(refresh_log).select("table_id", parse_stamp(F.col("stamp")).alias("s0"))
    w = Window.partitionBy("table_id").orderBy("c")
    running = Window.partitionBy("table_id").orderBy("c").rowsBetween(Window.unboundedPreceding, 0)
    eligible = F.col("s0").isNull() | (F.col("c") > F.col("s0"))
    steps = (
        periods.join(initial, "table_id", "left")
        .withColumn("eligible", eligible)
        .withColumn("rn", F.row_number().over(w))
        .withColumn("prev_eligible", F.lag("eligible").over(w))
        .withColumn("prev_f", F.lag("f").over(w))
    )
    breaker = F.col("eligible") & (
        F.coalesce(~F.col("prev_eligible"), F.lit(True)) | (F.col("prev_f") != F.col("c")))
    decided = (
        steps.withColumn("run_start", F.max(F.when(breaker, F.col("rn"))).over(running))
        .filter(F.col("eligible") & (((F.col("rn") - F.col("run_start")) % 2) == 0))
        .select("table_id", F.col("f").alias("refreshed_at"))
    )
    return always.unionByName(decided)
