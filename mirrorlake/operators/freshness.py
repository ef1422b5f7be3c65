"""Freshness of mirrors: latest stamps, staleness verdicts and refresh-log health.

Every function is a DataFrame transform over whole tables.  Per-mirror state is computed by
grouped aggregates (``max_by``), which Spark pre-aggregates map-side, so a mirror id holding a
large share of the log never lands whole in one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorlake.functions.schedule import DEFAULT_NOW, now_literal, previous_cutoff
from mirrorlake.functions.stamps import parse_stamp

REASONS = ["never_refreshed", "bad_schedule", "bad_stamp", "overdue"]

LOG_COLUMNS = ["table_id", "version", "logged_at", "operation", "stamp", "path", "n_rows"]


def cutoffs(mirrors: DataFrame, now=DEFAULT_NOW) -> DataFrame:
    """Each distinct (table_id, etl_hour, etl_minutes) with its latest cutoff before ``now``."""
    now_c = now_literal(now)
    return (
        mirrors.select("table_id", "etl_hour", "etl_minutes").distinct()
        .withColumn("cutoff", previous_cutoff(now_c, F.col("etl_hour"), F.col("etl_minutes")))
    )


def stamp_values(refresh_log: DataFrame) -> DataFrame:
    """Each distinct non-NULL stamp text, its parsed time (NULL when invalid) and its row count."""
    return (
        refresh_log.filter(F.col("stamp").isNotNull())
        .groupBy("stamp").agg(F.count(F.lit(1)).alias("n_rows"))
        .select("stamp", parse_stamp(F.col("stamp")).alias("parsed"), "n_rows")
    )


def latest_refresh(refresh_log: DataFrame) -> DataFrame:
    """Per table_id, the stamp of its highest version that carries one (parsable or not)."""
    return (
        refresh_log.filter(F.col("stamp").isNotNull())
        .groupBy("table_id")
        .agg(F.max("version").alias("version"), F.max_by("stamp", "version").alias("stamp"))
    )


def reason_expr(cutoff: Column, last_stamp: Column, now: Column) -> Column:
    """Why a mirror is stale, or 'fresh'.  Strict comparisons: a stamp equal to the cutoff is fresh."""
    parsed = parse_stamp(last_stamp)
    return (
        F.when(last_stamp.isNull(), F.lit("never_refreshed"))
        .when(cutoff.isNull(), F.lit("bad_schedule"))
        .when(parsed.isNull(), F.lit("bad_stamp"))
        .when((now > cutoff) & (cutoff > parsed), F.lit("overdue"))
        .otherwise(F.lit("fresh"))
    )


def staleness(mirrors: DataFrame, refresh_log: DataFrame, now=DEFAULT_NOW) -> DataFrame:
    """Staleness verdict and reason for every distinct (table_id, etl_hour, etl_minutes)."""
    now_c = now_literal(now)
    last = latest_refresh(refresh_log).select("table_id", F.col("stamp").alias("last_stamp"))
    return (
        cutoffs(mirrors, now).join(last, "table_id", "left")
        .withColumn("reason", reason_expr(F.col("cutoff"), F.col("last_stamp"), now_c))
        .select("table_id", "etl_hour", "etl_minutes", "cutoff", "last_stamp",
                (F.col("reason") != "fresh").alias("stale"), "reason")
    )


def freshness_report(mirrors: DataFrame, refresh_log: DataFrame, now=DEFAULT_NOW) -> DataFrame:
    """Number of mirrors per (lake_db, reason) at ``now``."""
    keys = mirrors.select("table_id", "etl_hour", "etl_minutes", "lake_db").distinct()
    verdicts = staleness(mirrors, refresh_log, now).select("table_id", "etl_hour", "etl_minutes", "reason")
    return (
        keys.join(verdicts, ["table_id", "etl_hour", "etl_minutes"])
        .groupBy("lake_db", "reason").agg(F.count(F.lit(1)).alias("n_mirrors"))
    )


def served_snapshots(refresh_log: DataFrame) -> DataFrame:
    """Per table_id, the snapshot to serve: its highest version that wrote a path."""
    return (
        refresh_log.filter(F.col("path").isNotNull())
        .groupBy("table_id")
        .agg(F.max("version").alias("version"),
             F.max_by(F.struct("path", "stamp", "n_rows"), "version").alias("s"))
        .select("table_id", "version", "s.path", "s.stamp", "s.n_rows")
    )


def session_recover_plan(mirrors: DataFrame, refresh_log: DataFrame) -> DataFrame:
    """For every distinct registered table_id, the served version, path, stamp and row count."""
    ids = mirrors.select("table_id").distinct()
    return ids.join(served_snapshots(refresh_log), "table_id", "left").select(
        "table_id", "version", "path", "stamp", "n_rows")


def mirror_status(mirrors: DataFrame, connections: DataFrame, refresh_log: DataFrame,
                  now=DEFAULT_NOW) -> DataFrame:
    """One row per registered mirror: connection found, served snapshot, last stamp, staleness."""
    key = ["table_id", "lake_db", "lake_table", "etl_hour", "etl_minutes"]
    conn_ids = connections.select(F.col("conn_id").alias("_cid"), F.lit(True).alias("_known")).distinct()
    found = (
        mirrors.select(*key, "conn_id")
        .join(conn_ids, F.col("conn_id") == F.col("_cid"), "left")
        .groupBy(*key).agg(F.coalesce(F.max("_known"), F.lit(False)).alias("conn_found"))
    )
    served = served_snapshots(refresh_log).select(
        "table_id", F.col("version").alias("served_version"), F.col("n_rows").alias("served_n_rows"))
    verdicts = staleness(mirrors, refresh_log, now).select(
        "table_id", "etl_hour", "etl_minutes", "last_stamp", "stale", "reason")
    return (
        found.join(served, "table_id", "left")
        .join(verdicts, ["table_id", "etl_hour", "etl_minutes"], "left")
        .select(*key, "conn_found", "served_version", "served_n_rows", "last_stamp", "stale", "reason")
    )


def schedule_violations(mirrors: DataFrame) -> DataFrame:
    """Registry rows whose cutoff would be refused at registration, with the first problem."""
    from mirrorlake.functions.schedule import field_problem

    hour_p = field_problem(F.col("etl_hour"), 23)
    minute_p = field_problem(F.col("etl_minutes"), 59)
    return (
        mirrors.select("table_id", "lake_db", "lake_table", "etl_hour", "etl_minutes").distinct()
        .withColumn("field", F.when(hour_p.isNotNull(), F.lit("etl_hour"))
                    .when(minute_p.isNotNull(), F.lit("etl_minutes")))
        .withColumn("problem", F.coalesce(hour_p, minute_p))
        .filter(F.col("problem").isNotNull())
    )


def invalid_stamp_rows(refresh_log: DataFrame) -> DataFrame:
    """Distinct log rows whose stamp is present but not a valid stamp."""
    return (
        refresh_log.filter(F.col("stamp").isNotNull() & parse_stamp(F.col("stamp")).isNull())
        .select(*LOG_COLUMNS).distinct()
    )


def late_log_rows(refresh_log: DataFrame, max_delay_seconds: int = 86400) -> DataFrame:
    """Log rows appended more than ``max_delay_seconds`` after the refresh they record started."""
    parsed = parse_stamp(F.col("stamp"))
    return (
        refresh_log.select("table_id", "version", "stamp", "logged_at").distinct()
        .withColumn("_parsed", parsed)
        .filter(F.col("_parsed").isNotNull())
        .withColumn("delay_seconds",
                    F.floor(F.timestamp_diff("MICROSECOND", F.col("_parsed"), F.col("logged_at")) / 1_000_000)
                    .cast("long"))
        .filter(F.col("delay_seconds") > max_delay_seconds)
        .drop("_parsed")
    )


def refresh_log_gaps(refresh_log: DataFrame) -> DataFrame:
    """Versions missing from each id's history between 0 and its highest version.

    Candidates are generated per id by ``sequence`` (proportional to the id's own versions) and
    anti-joined on (table_id, version), a shuffle that spreads even a dominant id across tasks.
    """
    top = refresh_log.groupBy("table_id").agg(F.max("version").alias("_v"))
    candidates = top.filter(F.col("_v") >= 0).select(
        "table_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_v"))).alias("missing_version"))
    present = refresh_log.select("table_id", F.col("version").alias("missing_version")).distinct()
    return candidates.join(present, ["table_id", "missing_version"], "left_anti")


CHECKPOINT_COLUMNS = ["table_id", "max_version", "stamped_version", "last_stamp", "served_version",
                      "served_path", "n_versions"]


def _condense(rows: DataFrame) -> DataFrame:
    """Per id: highest version, latest stamped and latest pathed versions, and the distinct versions."""
    stamped = F.when(F.col("stamp").isNotNull(), F.col("version"))
    pathed = F.when(F.col("path").isNotNull(), F.col("version"))
    return rows.groupBy("table_id").agg(
        F.max("version").alias("max_version"),
        F.max(stamped).alias("stamped_version"),
        F.max_by(F.col("stamp"), stamped).alias("last_stamp"),
        F.max(pathed).alias("served_version"),
        F.max_by(F.col("path"), pathed).alias("served_path"),
        F.array_sort(F.collect_set("version")).alias("versions"),
        F.max("logged_at").alias("through"),
    )


def log_checkpoint(refresh_log: DataFrame) -> DataFrame:
    """One row per id with what freshness and recovery need from its whole history.

    Besides the reported columns the state keeps ``versions`` (the id's distinct versions, one
    entry per refresh, so bounded by the id's own history) and ``through`` (the latest
    ``logged_at`` folded in), which let :func:`advance_checkpoint` fold in later rows exactly.
    """
    return _condense(refresh_log).withColumn("n_versions", F.size("versions").cast("long"))


def advance_checkpoint(state: DataFrame, refresh_log: DataFrame) -> DataFrame:
    """Fold the log rows appended after a checkpoint into it, reading only those rows.

    Rows are selected by ``logged_at`` from the checkpoint's overall high-water mark on (rows of that
    very time may have been appended since, and folding a row in twice changes nothing); the
    filter reaches the Parquet scan, so older row groups are skipped by their statistics.
    """
    through = state.agg(F.max("through")).first()[0]
    if through is not None:
        refresh_log = refresh_log.filter(F.col("logged_at") >= F.lit(through).cast("timestamp_ntz"))
    delta = _condense(refresh_log)
    merged = state.select(*CHECKPOINT_COLUMNS[:-1], "versions", "through").unionByName(delta)
    stamped = F.when(F.col("last_stamp").isNotNull(), F.col("stamped_version"))
    pathed = F.when(F.col("served_path").isNotNull(), F.col("served_version"))
    return merged.groupBy("table_id").agg(
        F.max("max_version").alias("max_version"),
        F.max(stamped).alias("stamped_version"),
        F.max_by(F.col("last_stamp"), stamped).alias("last_stamp"),
        F.max(pathed).alias("served_version"),
        F.max_by(F.col("served_path"), pathed).alias("served_path"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("versions")))).alias("versions"),
        F.max("through").alias("through"),
    ).withColumn("n_versions", F.size("versions").cast("long"))


def snapshot_retention(refresh_log: DataFrame, now=DEFAULT_NOW, keep_days: int = 7) -> DataFrame:
    """Old snapshot directories below the served version and older than the retention period."""
    now_c = now_literal(now)
    served = served_snapshots(refresh_log).select("table_id", F.col("version").alias("_served"))
    return (
        refresh_log.filter(F.col("path").isNotNull())
        .groupBy("table_id", "version", "path")
        .agg(F.min("logged_at").alias("_first"), F.min_by("n_rows", "logged_at").alias("n_rows"))
        .join(served, "table_id")
        .filter((F.col("version") < F.col("_served"))
                & (F.col("_first") < F.timestamp_add("DAY", F.lit(-keep_days), now_c)))
        .select("table_id", "version", "path", "n_rows")
    )


def mirror_size_trend(refresh_log: DataFrame) -> DataFrame:
    """First and latest refreshed row counts per id and the change between them."""
    per_version = (
        refresh_log.filter(F.col("path").isNotNull() & F.col("n_rows").isNotNull())
        .groupBy("table_id", "version").agg(F.max("n_rows").alias("rows"))
    )
    return (
        per_version.groupBy("table_id").agg(
            F.min("version").alias("first_version"), F.min_by("rows", "version").alias("first_rows"),
            F.max("version").alias("last_version"), F.max_by("rows", "version").alias("last_rows"),
            F.count(F.lit(1)).alias("n_refreshes"),
        )
        .withColumn("growth", F.col("last_rows") - F.col("first_rows"))
        .select("table_id", "first_version", "first_rows", "last_version", "last_rows", "growth", "n_refreshes")
    )


def daily_refresh_counts(refresh_log: DataFrame, mirrors: DataFrame) -> DataFrame:
    """Refreshes and copied rows per day (of the parsed stamp) and lake database."""
    refreshes = (
        refresh_log.select(*LOG_COLUMNS).distinct()
        .withColumn("_parsed", parse_stamp(F.col("stamp")))
        .filter(F.col("_parsed").isNotNull() & F.col("path").isNotNull())
        .select("table_id", F.col("_parsed").cast("date").alias("day"), "n_rows")
    )
    dbs = mirrors.select("table_id", "lake_db").distinct()
    return (
        refreshes.join(dbs, "table_id", "left")
        .groupBy("day", "lake_db")
        .agg(F.count(F.lit(1)).alias("n_refreshes"), F.sum("n_rows").alias("rows_copied"))
    )


# Versions missing from each id's history, in plain SQL over a table named refresh_log (DuckDB
# dialect); tests compare refresh_log_gaps with it.
REFRESH_LOG_GAPS_SQL = """
WITH tops AS (SELECT table_id, max(version) AS top FROM refresh_log GROUP BY table_id),
wanted AS (SELECT table_id, unnest(range(0, top + 1)) AS missing_version FROM tops WHERE top >= 0),
present AS (SELECT DISTINCT table_id, version FROM refresh_log)
SELECT w.table_id, CAST(w.missing_version AS BIGINT) AS missing_version
FROM wanted w LEFT JOIN present p ON p.table_id = w.table_id AND p.version = w.missing_version
WHERE p.version IS NULL
"""
