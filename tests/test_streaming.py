"""Streaming jobs fed in several files and restarted midway end equal to the batch queries."""

from pyspark.sql import functions as F

from mirrorlake import schemas
from mirrorlake.operators import freshness, runs
from mirrorlake.streaming import jobs as streams
from mirrorlake.tables import Tables


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` files of a growing folder; returns a function that adds the next."""
    pieces = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts))).cache()
    state = {"next": 0}

    def add():
        i = state["next"]
        pieces.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)
        state["next"] += 1

    return add


def test_staleness_and_latest_streams_restart_and_match_batch(spark, odd_dir, scratch):
    t = Tables(spark, odd_dir)
    log_dir = f"{scratch}/log"
    add = _split(t.refresh_log, log_dir, 4)
    add()
    add()
    kw = dict(out=f"{scratch}/stale", checkpoint=f"{scratch}/ck-stale", max_files=1)
    streams.staleness_stream(spark, t.mirrors, log_dir, "2024-03-15 12:00:00", **kw)
    latest_kw = dict(out=f"{scratch}/latest", checkpoint=f"{scratch}/ck-latest", max_files=1)
    streams.latest_refresh_stream(spark, log_dir, **latest_kw)
    add()
    add()
    got = streams.staleness_stream(spark, t.mirrors, log_dir, "2024-03-15 12:00:00", **kw)
    want = freshness.staleness(t.mirrors, t.refresh_log, "2024-03-15 12:00:00")
    keys = ["table_id", "etl_hour", "etl_minutes", "cutoff"]
    assert sorted(got.select(*keys).collect()) == sorted(want.select(*keys).collect())
    assert got.count() == want.count()
    latest = streams.latest_refresh_stream(spark, log_dir, **latest_kw)
    assert sorted(latest.select("table_id", "version").collect()) == sorted(
        freshness.latest_refresh(t.refresh_log).select("table_id", "version").collect())


def test_statement_reads_stream_counts_each_statement_once(spark, scratch):
    from datetime import datetime as dt

    st = spark.createDataFrame([
        (1, "u", dt(2024, 3, 1, 10), "SELECT * FROM core.a JOIN core.a x ON 1=1", None),
        (1, "u", dt(2024, 3, 1, 10), "SELECT * FROM core.a JOIN core.a x ON 1=1", None),
        (2, "u", dt(2024, 3, 2, 10), "SELECT * FROM core.b", ["core.a"]),
        (3, "u", dt(2024, 3, 1, 23), "SELECT * FROM core.a", None),
    ], schemas.STATEMENTS)
    mirrors = spark.createDataFrame([("a", "c", "s", "core", "a", None, "6", "30", None),
                                     ("b", "c", "s", "core", "b", None, "6", "30", None)], schemas.MIRRORS)
    add = _split(st, f"{scratch}/st", 2)
    for _ in range(2):
        add()
        got = streams.statement_reads_stream(spark, mirrors, f"{scratch}/st", out=f"{scratch}/reads",
                                             checkpoint=f"{scratch}/ck-reads")
    assert sorted((str(r.day), r.table_id, r.n_statements) for r in got.collect()) == [
        ("2024-03-01", "a", 2), ("2024-03-02", "a", 1), ("2024-03-02", "b", 1)]
