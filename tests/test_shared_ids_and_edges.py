"""Mirrors that share an id, columns that change at the source, and the edges of schedules and days."""

from datetime import datetime as dt
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from table_rows import rows_of, table
from mirrorlake.functions.schedule import previous_cutoff
from mirrorlake.operators import freshness, reads, registry, runs
from mirrorlake.operators.replay import workload_replay
from mirrorlake.plans.engine import Lake, MirrorError

NOW = "2024-03-10 10:00:00"


class Source:
    def __init__(self, tables):
        self.tables = tables

    def read(self, source_table, read_options=None):
        return self.tables[source_table]

    def probe(self):
        return None


@pytest.fixture
def lake(spark, scratch):
    tag = scratch[-8:].lower()
    source = Source({"a": spark.range(3), "b": spark.range(5).select(F.col("id").cast("string").alias("name"))})
    lk = Lake(spark, f"{scratch}/lake", source_for=lambda conn: source, registry_db=f"registry_{tag}")
    rows = [("m1", "c1", name, f"shared_{tag}", name, None, "6", "30", None) for name in ("a", "b")]
    conn = [("c1", "jdbc:test://source", {}, "scope", "pw", None, None, None, None)]
    lk.setup({"connections": table(spark, "connections", conn), "mirrors": table(spark, "mirrors", rows)})
    return lk, source, f"shared_{tag}"


def test_mirrors_sharing_an_id_serve_their_own_rows(lake):
    lk, _, db = lake
    assert lk.sql(f"SELECT * FROM {db}.b", NOW).count() == 5
    assert lk.sql(f"SELECT * FROM {db}.a", NOW).count() == 3
    before = lk.refresh_log.count()
    assert lk.sql(f"SELECT name FROM {db}.b JOIN {db}.a ON name = id", NOW).count() == 3
    assert lk.refresh_log.count() == before
    with pytest.raises(MirrorError):
        lk.mirror("m1")


def test_new_columns_are_served_and_old_readers_go_on(lake, spark):
    lk, source, db = lake
    old = lk.sql(f"SELECT * FROM {db}.a", NOW)
    source.tables["a"] = spark.range(4).select(F.col("id").cast("string").alias("id"), F.lit(1).alias("more"))
    new = lk.sql(f"SELECT * FROM {db}.a", "2024-03-11 10:00:00")
    assert new.dtypes == [("id", "string"), ("more", "int")] and new.count() == 4
    assert old.count() == 3


def test_large_hours_have_a_cutoff(spark):
    now, midnight = F.lit(NOW).cast("timestamp_ntz"), dt(2024, 3, 10)
    found = spark.range(1).select(*(previous_cutoff(now, F.lit(h), F.lit("0")) for h in ("-20000", "1000000", "999999999999"))).first()
    assert tuple(found) == (midnight + timedelta(hours=-20000), midnight + timedelta(hours=1000000 - 24), None)


def test_checkpoint_takes_rows_of_its_latest_time(spark):
    row = lambda version: ("m", version, dt(2024, 1, 1), "WRITE", "2024-01-01 00:00:00", f"/p/{version}", 1)
    state = freshness.log_checkpoint(table(spark, "refresh_log", [row(1)]))
    after = freshness.advance_checkpoint(state, table(spark, "refresh_log", [row(1), row(2)])).first()
    assert (after["max_version"], after["n_versions"]) == (2, 2)


def test_rows_that_differ_only_in_options_are_kept(spark):
    row = lambda options: ("m", "c", "s", "d", "t", None, "1", "2", options)
    rows = [row({"a": "1, b -> 2"}), row({"a": "1", "b": "2"}), row({"b": "2", "a": "1"}), row(None)]
    assert registry.distinct_mirror_rows(table(spark, "mirrors", rows)).count() == 3


def test_hot_mirrors_count_the_name_read(spark):
    mirrors = table(spark, "mirrors", [("m", "c", "s", "d", name, None, "30", "0", None) for name in ("t", "u")])
    text = "SELECT * FROM d.t"
    statements = table(spark, "statements", [(1, "x", dt(2024, 1, 1, 3), text, None), (2, "y", dt(2024, 1, 1, 7), text, None)])
    assert rows_of(reads.hot_mirrors_topk(statements, mirrors)) == [(1, "d", "t", 2)]
    log = lambda stamp: table(spark, "refresh_log", [("m", 1, dt(2024, 1, 1), "WRITE", stamp, "/p", 1)])
    replay = lambda stamp: rows_of(workload_replay(statements, mirrors, log(stamp)))
    assert replay("2023-12-31 12:00:00") == [("m", dt(2024, 1, 1, 7))]
    assert replay(None) == [("m", dt(2024, 1, 1, 3)), ("m", dt(2024, 1, 1, 7))]


def test_concurrency_over_midnight(spark):
    run = lambda i, start, end: (i, "m", None, start, end, "TERMINATED", "SUCCESS", start, end, None)
    rows = [run(1, dt(2024, 1, 1, 22), dt(2024, 1, 2)), run(2, dt(2024, 1, 1, 23), dt(2024, 1, 3, 12)), run(3, dt(2024, 1, 2, 5), dt(2024, 1, 2, 5))]
    found = runs.refresh_concurrency(table(spark, "refresh_runs", [tuple(r) for r in rows]))
    assert [(r["n_runs"], r["peak"]) for r in found.orderBy("day").collect()] == [(2, 2), (1, 1)]
