"""Refresh runs: reducing the poll log to run outcomes, and reports over them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorlake.functions.schedule import DEFAULT_NOW, now_literal

RUN_FIELDS = ["table_id", "stmt_id", "submitted_at", "polled_at", "life_cycle_state", "result_state",
              "started_at", "ended_at", "state_message"]
ENDED_STATES = ["TERMINATED", "INTERNAL_ERROR"]


def whole_seconds(start, end):
    """``end - start`` in whole seconds rounded down; NULL if either is NULL."""
    return F.floor(F.timestamp_diff("MICROSECOND", start, end) / 1_000_000).cast("long")


def run_outcomes(refresh_runs: DataFrame, keep_polled_at: bool = False) -> DataFrame:
    """The last polled state of every run, its number of distinct polls and its duration."""
    last = (
        refresh_runs.groupBy("run_id").agg(
            F.max_by(F.struct(*RUN_FIELDS), "polled_at").alias("r"),
            F.count_distinct("polled_at").alias("n_polls"))
        .select("run_id", "r.*", "n_polls")
        .withColumn("duration_seconds", whole_seconds(F.col("started_at"), F.col("ended_at")))
    )
    cols = ["run_id", "table_id", "stmt_id", "submitted_at", "life_cycle_state", "result_state", "started_at",
            "ended_at", "state_message", "n_polls", "duration_seconds"]
    return last.select(*cols, *(["polled_at"] if keep_polled_at else []))


def mirror_run_summary(refresh_runs: DataFrame) -> DataFrame:
    """Per mirror id: how its runs ended and the message of its latest failure."""
    runs = run_outcomes(refresh_runs)
    failed = F.col("result_state") == "FAILED"
    return runs.groupBy("table_id").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count(F.when(F.col("result_state") == "SUCCESS", 1)).alias("n_success"),
        F.count(F.when(failed, 1)).alias("n_failed"),
        F.count(F.when(F.col("result_state") == "CANCELED", 1)).alias("n_canceled"),
        F.count(F.when(F.col("result_state").isNull(), 1)).alias("n_open"),
        F.max_by(F.col("state_message"), F.when(failed, F.struct("submitted_at", "run_id"))).alias("last_error"),
    )


def stale_served_statements(refresh_runs: DataFrame, statements: DataFrame) -> DataFrame:
    """Statements whose caused refresh never succeeded, so they may have read old rows."""
    runs = run_outcomes(refresh_runs).filter(F.col("stmt_id").isNotNull())
    ok = F.col("result_state") == "SUCCESS"
    pairs = (
        runs.groupBy("stmt_id", "table_id").agg(
            F.count(F.lit(1)).alias("n_runs"),
            F.max(F.when(ok, 1).otherwise(0)).alias("_ok"),
            F.max(F.when(F.col("result_state").isNull() | ~ok, 1).otherwise(0)).alias("_bad"))
        .filter((F.col("_bad") == 1) & (F.col("_ok") == 0))
    )
    who = statements.groupBy("stmt_id").agg(F.min("user_name").alias("user_name"),
                                            F.min("submitted_at").alias("submitted_at"))
    return pairs.join(who, "stmt_id", "left").select("stmt_id", "table_id", "user_name", "submitted_at", "n_runs")


def refresh_concurrency(refresh_runs: DataFrame, bucket: str = "HOUR") -> DataFrame:
    """Per day, runs started and the peak number running at once (half-open intervals).

    A sweep over +1/-1 events.  The running count is split by time bucket: the count carried
    into each bucket comes from a small per-bucket aggregate, and each bucket's own events are
    summed in a window over that bucket only, so no single task holds a whole busy day.
    """
    runs = run_outcomes(refresh_runs).filter(F.col("started_at").isNotNull() & F.col("ended_at").isNotNull())
    started = runs.groupBy(F.col("started_at").cast("date").alias("day")).agg(F.count(F.lit(1)).alias("n_runs"))
    spans = runs.filter(F.col("ended_at") > F.col("started_at"))
    events = spans.select(F.col("started_at").alias("t"), F.lit(1).alias("delta")).unionByName(
        spans.select(F.col("ended_at").alias("t"), F.lit(-1).alias("delta")))
    events = events.withColumn("b", F.date_trunc(bucket, "t"))
    from pyspark.sql.window import Window

    per_bucket = events.groupBy("b").agg(F.sum("delta").alias("bucket_delta"))
    carried = per_bucket.select(
        "b", (F.sum("bucket_delta").over(Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("carried"))
    within = Window.partitionBy("b").orderBy("t", "delta").rowsBetween(Window.unboundedPreceding, 0)
    counts = (
        events.withColumn("running", F.sum("delta").over(within))
        .join(carried, "b")
        .withColumn("active", F.coalesce("carried", F.lit(0)) + F.col("running"))
        .filter(F.col("delta") == 1)
        .groupBy(F.col("t").cast("date").alias("day")).agg(F.max("active").alias("peak_events"))
    )
    # A run that ends at midnight does not run on the next day; days without events carry on too.
    last_moment = F.col("t") - F.when(F.col("delta") == -1, F.expr("INTERVAL 1 MICROSECOND")).otherwise(F.expr("INTERVAL 0 MICROSECOND"))
    per_day_delta = (events.select(last_moment.cast("date").alias("day"), "delta")
                     .unionByName(started.select("day", F.lit(0).alias("delta"))).groupBy("day").agg(F.sum("delta").alias("d")))
    at_midnight = per_day_delta.select(
        "day", F.sum("d").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)).alias("at_start"))
    return (
        started.join(counts, "day", "left").join(at_midnight, "day", "left")
        .select("day", "n_runs",
                F.greatest(F.coalesce("peak_events", F.lit(0)), F.coalesce("at_start", F.lit(0))).cast("long")
                .alias("peak"))
    )


def stuck_runs(refresh_runs: DataFrame, now=DEFAULT_NOW, limit_minutes: int = 60) -> DataFrame:
    """Runs whose last state is not an end state and that were submitted long before ``now``."""
    now_c = now_literal(now)
    runs = run_outcomes(refresh_runs, keep_polled_at=True)
    age = F.floor(F.timestamp_diff("MICROSECOND", F.col("submitted_at"), now_c) / 60_000_000).cast("long")
    return (
        runs.filter(~F.col("life_cycle_state").isin(*ENDED_STATES))
        .filter(F.col("submitted_at") < F.timestamp_add("MINUTE", F.lit(-limit_minutes), now_c))
        .select("run_id", "table_id", "life_cycle_state", "polled_at", age.alias("age_minutes"))
    )


def run_connections(refresh_runs: DataFrame, mirrors: DataFrame) -> DataFrame:
    """Runs with a duration, each once per distinct connection of its mirror id (NULL if none)."""
    runs = run_outcomes(refresh_runs).filter(F.col("duration_seconds").isNotNull())
    conns = mirrors.select("table_id", "conn_id").distinct()
    return runs.join(conns, "table_id", "left").select("run_id", "conn_id", "duration_seconds").distinct()


def approx_run_duration_quantiles(refresh_runs: DataFrame, mirrors: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 run durations per connection (rank error about 1/accuracy)."""
    q = F.percentile_approx(F.col("duration_seconds").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        run_connections(refresh_runs, mirrors).groupBy("conn_id")
        .agg(F.count(F.lit(1)).alias("n_runs"), q.alias("q"))
        .select("conn_id", "n_runs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


# The last poll of every run, stated in plain SQL over a table named refresh_runs (DuckDB dialect);
# tests compare run_outcomes with it.
RUN_OUTCOMES_SQL = """
WITH polls AS (SELECT DISTINCT * FROM refresh_runs),
counts AS (SELECT run_id, count(DISTINCT polled_at) AS n_polls FROM polls GROUP BY run_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY polled_at DESC) AS rn FROM polls)
SELECT r.run_id, r.table_id, r.stmt_id, r.submitted_at, r.life_cycle_state, r.result_state,
       r.started_at, r.ended_at, r.state_message, c.n_polls,
       CAST(floor((epoch_us(r.ended_at) - epoch_us(r.started_at)) / 1000000.0) AS BIGINT) AS duration_seconds
FROM ranked r JOIN counts c USING (run_id)
WHERE r.rn = 1
"""


def error_groups(refresh_runs: DataFrame) -> DataFrame:
    """Failed runs by kind of error: the message's first line, with every word that holds a digit replaced by '#'."""
    kind = F.regexp_replace(F.substring_index("state_message", "\n", 1), "[A-Za-z_]*[0-9][A-Za-z0-9_]*", "#")
    return (run_outcomes(refresh_runs).where("result_state = 'FAILED'").groupBy(kind.alias("error_kind"))
            .agg(F.count(F.lit(1)).alias("n_runs"), F.count_distinct("table_id").alias("n_mirrors"),
                 F.min("submitted_at").alias("first_seen"), F.max("submitted_at").alias("last_seen")))
