from datetime import datetime as dt

import pytest
from pyspark.sql import functions as F

from table_rows import table
from mirrorlake.plans.engine import Lake, MirrorError, each_side_by_side


class TablesSource:
    """A source whose tables are DataFrames held in a dict; a missing name fails to read."""

    def __init__(self, tables):
        self.tables = tables

    def read(self, source_table, read_options=None):
        if source_table not in self.tables:
            raise RuntimeError(f"table {source_table} does not exist")
        return self.tables[source_table]

    def probe(self):
        return None


def _conn(conn_id):
    return (conn_id, "jdbc:test://source", {"database": "d"}, "scope", "pw", None, None, None, None)


def _mirror(table_id, source, name, hour="6", minutes="30"):
    return (table_id, "c1", source, "lake", name, None, hour, minutes, None)


@pytest.fixture
def source_tables(spark, smallest_dir):
    return {name: spark.read.parquet(f"{smallest_dir}/{name}.parquet")
            for name in ("orders", "customer", "nation")}


@pytest.fixture
def lake_with_mirrors(spark, scratch, source_tables):
    src = TablesSource(source_tables)
    # Lake names live in the session catalog, which every test shares; start each with none.
    spark.sql("DROP DATABASE IF EXISTS lake CASCADE")
    lk = Lake(spark, f"{scratch}/lake", source_for=lambda conn: src, registry_db="reg_" + scratch[-8:].lower())
    lk.setup({"connections": table(spark, "connections", [_conn("c1")]),
              "mirrors": table(spark, "mirrors", [
                  _mirror("m1", "orders", "orders"), _mirror("m2", "customer", "customer"),
                  _mirror("m3", "missing_table", "missing")])})
    return lk


def test_refresh_if_stale_refreshes_then_skips(lake_with_mirrors, source_tables):
    lk = lake_with_mirrors
    first = lk.refresh_if_stale("m1", "2024-03-10 10:00:00")
    assert (first["status"], first["version"], first["stamp"]) == ("refreshed", 1, "2024-03-10 10:00:00")
    assert first["n_rows"] == source_tables["orders"].count()
    assert lk.refresh_if_stale("m1", "2024-03-10 10:00:00")["status"] == "skipped"
    again = lk.refresh_if_stale("m1", "2024-03-11 06:30:01")
    assert (again["status"], again["version"]) == ("refreshed", 2)
    with pytest.raises(MirrorError):
        lk.refresh_if_stale("nope", "2024-03-10 10:00:00")


def test_snapshot_is_the_source_and_old_readers_keep_working(spark, lake_with_mirrors, source_tables):
    lk = lake_with_mirrors
    lk.refresh("m1", "2024-03-10 10:00:00")
    old = spark.table("lake.orders")
    old_rows = sorted(old.collect())
    assert old_rows == sorted(source_tables["orders"].collect())
    assert old.schema == source_tables["orders"].schema
    lk.refresh("m1", "2024-03-11 10:00:00")
    assert sorted(old.collect()) == old_rows
    log = lk.refresh_log.filter(F.col("table_id") == "m1").orderBy("version").collect()
    assert [(r.version, r.stamp) for r in log] == [(1, "2024-03-10 10:00:00"), (2, "2024-03-11 10:00:00")]
    assert log[0].path != log[1].path


def test_read_through_sql_refreshes_each_mirror_once(spark, lake_with_mirrors, source_tables):
    lk = lake_with_mirrors
    sql = ("SELECT c_mktsegment, count(*) AS n_orders, sum(CAST(o_totalprice AS DECIMAL(18,2))) AS revenue "
           "FROM lake.orders JOIN lake.customer ON o_custkey = c_custkey "
           "WHERE o_orderkey IN (SELECT o_orderkey FROM lake.orders) "
           "AND 'lake.missing' <> '' /* lake.missing */ GROUP BY c_mktsegment")
    got = sorted(lk.sql(sql, "2024-03-10 10:00:00").collect())
    for name in ("orders", "customer"):
        source_tables[name].createOrReplaceTempView(f"src_{name}")
    plain = sql.replace("FROM lake.orders", "FROM src_orders").replace("lake.customer", "src_customer")
    want = sorted(spark.sql(plain).collect())
    assert got == want
    assert lk.refresh_log.filter(F.col("stamp").isNotNull()).count() == 2
    lk.sql(sql, "2024-03-10 11:00:00").collect()
    assert lk.refresh_log.filter(F.col("stamp").isNotNull()).count() == 2
    with pytest.raises(MirrorError):
        lk.sql("SELECT * FROM lake.missing", "2024-03-10 10:00:00")


def test_refresh_many_reports_failures_without_stopping(lake_with_mirrors):
    out = {r.table_id: r for r in lake_with_mirrors.refresh_many(["m1", "m3", "m1", "m2"],
                                                                 "2024-03-10 10:00:00").collect()}
    assert set(out) == {"m1", "m2", "m3"}
    assert out["m1"].status == out["m2"].status == "refreshed"
    assert out["m3"].status == "failed" and out["m3"].error and out["m3"].version is None


def test_setup_keeps_rows_and_recover_serves_last_snapshot(spark, lake_with_mirrors, scratch):
    lk = lake_with_mirrors
    lk.refresh("m2", "2024-03-10 10:00:00")
    assert {r.registry: r.n_rows for r in lk.setup().collect()} == {
        "connections": 1, "mirrors": 3, "refresh_log": 1}
    spark.sql("DROP TABLE lake.customer")
    plan = {r.table_id: r.version for r in lk.recover().collect()}
    assert plan == {"m1": None, "m2": 1, "m3": None}
    assert spark.table("lake.customer").count() > 0


def test_a_long_table_is_taken_piece_by_piece():
    taken = []
    results = each_side_by_side(lambda n: n + 1, (taken.append(n) or n for n in range(10000)), at_once=2)
    assert [next(results) for _ in range(3)] == [1, 2, 3]
    assert len(taken) < 100
    assert list(results) == list(range(4, 10001))


def test_recover_serves_names_that_share_an_id_from_their_own_folders(spark, lake_with_mirrors, scratch):
    lk, odd = lake_with_mirrors, "m /*~+é%"
    own = (odd, "c1", "customer", "lake", "own", f" {scratch}/own place/ ", "6", "30", None)
    lk._append("mirrors", table(spark, "mirrors", [_mirror(odd, "orders", "A_b"), own]))
    assert {r[0] for r in lk.mirrors.select(lk._snapshot_folders()).collect()} == {
        lk.snapshot_folder(r.asDict()) for r in lk.mirrors.collect()}
    mirrors = lk.mirrors_of(odd)
    for m in mirrors:
        lk.refresh(m, "2024-03-10 10:00:00")
    wanted = {m["lake_table"]: sorted(spark.table(f"lake.`{m['lake_table']}`").collect()) for m in mirrors}
    gone = f"abfss://lake@gone.example/{odd}/v1"  # a store that this session cannot reach
    lk._append("refresh_log", table(spark, "refresh_log", [("m1", 1, dt(2024, 1, 1), "WRITE", None, gone, 1)]))
    for name in wanted:
        spark.sql(f"DROP TABLE lake.`{name}`")
    lk.recover()
    assert {name: sorted(spark.table(f"lake.`{name}`").collect()) for name in wanted} == wanted
    assert not spark.catalog.tableExists("lake.orders")


def test_clone_schema_logs_version_zero(lake_with_mirrors):
    cols = lake_with_mirrors.clone_schema("m2").collect()
    assert [(c.position, c.column_name, c.data_type, c.n_rows) for c in cols] == [
        (1, "c_custkey", "BIGINT", 0), (2, "c_name", "STRING", 0), (3, "c_nationkey", "INT", 0),
        (4, "c_acctbal", "DOUBLE", 0), (5, "c_mktsegment", "STRING", 0)]
    log = lake_with_mirrors.refresh_log.collect()
    assert [(r.version, r.stamp) for r in log] == [(0, None)]


def test_registration_clones_a_batch_with_few_writes(spark, lake_with_mirrors, source_tables, monkeypatch):
    from mirrorlake.sources import lake

    lk, writes = lake_with_mirrors, []
    odd = spark.createDataFrame([], "`a b` int, `order` string, s struct<x: int, `y``z`: array<date>>")
    tables = {f"part_{i}": odd if i % 2 else source_tables["nation"] for i in range(40)}
    monkeypatch.setattr(lk, "source_for", lambda conn: TablesSource(tables))
    write = lake.write_version_at
    monkeypatch.setattr(lake, "write_version_at", lambda *args: writes.append(args) or write(*args))
    found = lk.register_mirrors(table(spark, "mirrors", [_mirror(f"p{i}", f"part_{i}", f"part_{i}") for i in range(40)])).collect()
    assert [r.status for r in found] == ["registered"] * 40
    assert 2 <= len(writes) <= 16  # those begun together may each write
    log = {r.table_id: r for r in lk.refresh_log.collect()}
    assert len(log) == len({r.path for r in log.values()}) == 40
    for i in (0, 1, 38, 39):
        served = spark.table(f"lake.part_{i}")
        assert served.schema == spark.read.parquet(log[f"p{i}"].path).schema
        assert (served.columns, served.count()) == (tables[f"part_{i}"].columns, 0)
