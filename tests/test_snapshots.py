"""Histories of snapshots, comparison of copies, statements over past snapshots, and tables of other owners."""

from datetime import datetime as dt

import pytest
from pyspark.sql import functions as F

from mirrorlake.plans import snapshots
from mirrorlake.plans.engine import DuplicateError, Lake, MirrorError
from table_rows import rows_of, table

DAYS = [dt(2024, 1, d, 6, 30) for d in range(1, 6)]
NAN = float("nan")


class Source:
    def __init__(self, tables):
        self.tables = tables

    def read(self, source_table, read_options=None):
        return self.tables[source_table]

    def probe(self):
        if not self.tables:
            raise RuntimeError("no answer")


@pytest.fixture
def lake(spark, scratch):
    """An empty lake over tables a and b; returns it, its source and a database name of its own."""
    tag = scratch[-8:].lower()
    source = Source({"a": spark.range(3), "b": spark.range(5)})
    lk = Lake(spark, f"{scratch}/lake", source_for=lambda conn: source, registry_db=f"registry_{tag}")
    lk.setup({"connections": table(spark, "connections", [("c1", "jdbc:test://source", {}, "scope", "pw", None, None, None, None)])})
    return lk, source, f"db_{tag}"


def mirror(db, name, **more):
    return {"table_id": f"m_{name}", "conn_id": "c1", "source_table": name, "lake_db": db, "lake_table": name, "etl_hour": "6", "etl_minutes": "30"} | more


def test_history_gives_back_every_snapshot(spark, scratch):
    """Rows that repeat, go, come back and change, with NULL, NaN and an empty snapshot."""
    taken = [[(1, None, 1.0), (2, "x", NAN), (2, "x", NAN), (3, "é", None)], [(1, None, 1.0), (2, "x", NAN), (3, "E", None)], [],
             [(1, None, 1.0), (3, "é", None)], [(1, None, 1.0), (3, "é", None)]]
    read = lambda rows: spark.createDataFrame(rows, "id long, name string, price double")
    for version, (rows, at) in enumerate(zip(taken, DAYS), 1):
        snapshots.add_snapshot(spark, f"{scratch}/history", read(rows), at, version)
    found = snapshots.read_history(spark, f"{scratch}/history")
    for rows, at in zip(taken, DAYS):
        then = found.where((F.col("valid_from") <= F.lit(at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(at))))
        then = then.select("id", "name", "price", F.explode(F.sequence(F.lit(1), "n_copies"))).drop("col")
        assert tuple(snapshots.difference(read(rows), then).first()) == (len(rows), len(rows), 0, 0)
    assert rows_of(found.where("id = 1"), "valid_from", "valid_to") == [(DAYS[0], DAYS[2]), (DAYS[3], None)]
    before = found.count()
    snapshots.add_snapshot(spark, f"{scratch}/history", read([]), DAYS[4], 5)
    assert snapshots.read_history(spark, f"{scratch}/history").count() == before


def test_difference_counts_repeats(spark):
    read = lambda rows: spark.createDataFrame(rows, "id long, name string, price double")
    row, other = (1, None, NAN), (1, "", NAN)
    found = snapshots.difference(read([row] * 3 + [other]), read([row, (2, "x", 0.0)]))
    assert tuple(found.first()) == (4, 2, 3, 1)
    assert tuple(snapshots.difference(read([row]), read([row]).drop("price")).first()) == (1, 1, 1, 1)


def test_statement_over_past_snapshots(spark, lake):
    lk, source, db = lake
    for name in ("a", "b"):
        lk.register_mirror(**mirror(db, name))
    lk.refresh_many(["m_a", "m_b"], "2024-01-15 10:00:00").collect()
    source.tables = {"a": spark.range(100), "b": spark.range(50)}
    lk.refresh_many(["m_a", "m_b"], "2024-01-16 10:00:00").collect()
    log = lk.refresh_log.count()
    source.tables = {}
    text = f"WITH b AS (SELECT * FROM {db}.`a`) SELECT a.id FROM {db}.a JOIN {db}.b AS other ON a.id = other.id JOIN b USING (id) -- {db}.a"
    assert lk.sql_as_of(text, "2024-01-15 12:00:00").count() == 3
    assert lk.sql_as_of(text, "2024-01-16 10:00:00").count() == 50
    with pytest.raises(MirrorError):
        lk.sql_as_of(text, "2024-01-15 09:59:59")
    assert lk.refresh_log.count() == log and spark.table(f"{db}.a").count() == 100


@pytest.mark.parametrize("columns", ["id", "other"])
def test_tables_of_others_are_left_alone(spark, lake, columns):
    lk, _, db = lake
    spark.sql(f"CREATE DATABASE {db} LOCATION '{lk.root}/../{db}'")
    spark.range(7).withColumnRenamed("id", columns).write.saveAsTable(f"{db}.a")
    with pytest.raises(MirrorError):
        lk.register_mirror(**mirror(db, "a"))
    assert lk.mirrors.count() == 0 and lk.refresh_log.count() == 0
    assert lk.sql(f"SELECT * FROM {db}.a", "2024-03-10 10:00:00").count() == 7
    # Even a row that got into the registry in another way gives no claim to the table.
    lk._append("mirrors", table(spark, "mirrors", [("m", "c1", "a", db, "a", None, "6", "30", None)]))
    with pytest.raises(MirrorError):
        lk.sql(f"SELECT * FROM {db}.a", "2024-03-10 10:00:00")
    assert spark.table(f"{db}.a").count() == 7 and spark.table(f"{db}.a").columns == [columns]


def test_registration_after_a_deletion_is_seen(spark, lake):
    lk, _, db = lake
    lk.register_mirror(**mirror(db, "a"))
    with pytest.raises(DuplicateError):
        lk.register_mirror(**mirror(db, "a", table_id="again"))
    lk.delete_mirrors(["m_a", "unknown"])
    lk.register_mirror(**mirror(db, "b"))
    assert rows_of(lk.mirrors, "table_id") == [("m_b",)]
    assert rows_of(spark.table(f"{lk.registry_db}.mirrors"), "table_id") == [("m_b",)]
    with pytest.raises(MirrorError):
        lk.mirrors_of("m_a")
    assert rows_of(lk.refresh_log, "table_id", "version") == [("m_a", 0), ("m_b", 0)]


def test_every_outcome_of_registration(spark, lake):
    lk, source, db = lake
    lk.register_mirror(**mirror(db, "a"))
    del source.tables["a"]
    row = lambda source_table, name, conn="c1", hour="6": ("m", conn, source_table, db, name, None, hour, "30", None)
    found = lk.register_mirrors(table(spark, "mirrors", [
        row("a", "a"), row("b", "A"), row("b", "x", "none"), row("b", "y", hour="24"), row("a", "z"), row("b", "Z"), row("b", "Z", "none"), row("c", "z")]))
    assert rows_of(found, "source_table", "lake_table", "n_payloads", "status") == [
        ("a", "a", 1, "duplicate"), ("a", "z", 1, "unreachable"), ("b", "A", 1, "name_taken"), ("b", "Z", 2, "registered"),
        ("b", "x", 1, "orphan"), ("b", "y", 1, "bad_schedule"), ("c", "z", 1, "name_taken")]
    assert rows_of(lk.mirrors, "lake_table") == [("Z",), ("a",)]
    connection = {"jdbc_url": "jdbc:test://other", "jdbc_options": {"user": "u"}}
    name = lk.register_connection(**connection)
    with pytest.raises(DuplicateError):
        lk.register_connection(**connection)
    source.tables = {}
    with pytest.raises(MirrorError):
        lk.register_connection(jdbc_url="jdbc:test://third")
    assert rows_of(lk.connections, "conn_id") == [("c1",), (name,)]


def test_names_are_found_as_spark_finds_them(spark, lake):
    lk, source, db = lake
    lk.register_mirror(**mirror(db, "a"))
    assert lk.sql(f"SELECT * FROM {db.upper()}.A", "2024-03-10 10:00:00").count() == 3
    source.tables["a"] = spark.range(4)
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(db)
    try:
        assert lk.sql("SELECT * FROM a", "2024-03-11 10:00:00").count() == 4
        source.tables["a"] = spark.range(9)
        spark.range(1).createOrReplaceTempView("a")
        assert lk.sql("SELECT * FROM a", "2024-03-12 10:00:00").count() == 1
        spark.catalog.dropTempView("a")
    finally:
        spark.catalog.setCurrentDatabase(before)
    assert lk.refresh_log.where("stamp IS NOT NULL").count() == 2
    lk.sql("SELECT 1", "2024-03-12 10:00:00", extra_tables=[f"`{db}`.a"])
    assert spark.table(f"{db}.a").count() == 9


def test_a_workload_refreshes_each_stale_mirror_once(spark, lake):
    lk, _, db = lake
    for name in ("a", "b"):
        lk.register_mirror(**mirror(db, name))
    statements = table(spark, "statements", [(i, "u", dt(2024, 1, 1), f"SELECT * FROM {db}.a", None) for i in range(3)])
    assert rows_of(lk.refresh_workload(statements, now="2024-03-10 10:00:00"), "table_id", "status") == [("m_a", "refreshed")]
    assert lk.refresh_workload(statements, now="2024-03-10 10:00:00").count() == 0


def test_drift_and_counts_by_lake_table(spark, lake):
    lk, source, db = lake
    for name in ("a", "b"):
        lk.register_mirror(**mirror(db, name, table_id="shared"))
    lk.refresh_many(["shared"], "2024-03-10 10:00:00").collect()
    assert lk.schema_drift().count() == 0
    source.tables["a"] = spark.range(3).select(F.col("id").cast("int").alias("id"), F.lit(1).alias("more"))
    assert rows_of(lk.schema_drift(), "lake_table", "column_name", "change") == [("a", "id", "retyped"), ("a", "more", "added")]
    del source.tables["b"]
    assert [(r.source, r.ok, r.n_rows, bool(r.error)) for r in lk.check_sources().orderBy("source").collect()] == [
        ("a", True, 3, False), ("b", False, None, True)]
