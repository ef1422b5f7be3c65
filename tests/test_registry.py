"""Lookups and column functions over small registries."""

from datetime import datetime as dt

import pytest
from pyspark.sql import functions as F

from mirrorlake import jobs
from mirrorlake.functions.identifiers import name_parts
from mirrorlake.operators import reads, registry
from mirrorlake.sources import files
from table_rows import rows_of, table

AT = dt(2024, 1, 1)


def mirror(table_id, conn, db, name):
    return (table_id, conn, "s", db, name, None, "6", "0", None)


def connection(conn_id, url, options=None, staging=None, probe=None):
    return (conn_id, url, options, "scope", "key", None, None, staging, probe)


def test_names_as_typed(spark):
    names = ["t", "d.t", "`c`.`d`.t", "a.b.c.d", "`d.t`", " d.t", "", ".t", None]
    found = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, n string").select("i", name_parts(F.col("n")).alias("p"))
    assert [tuple(r.p) for r in found.orderBy("i").collect()] == [
        (None, "default", "t"), (None, "d", "t"), ("c", "d", "t"), (None, None, None), (None, "d", "t"), (None, " d", "t"),
        (None, "default", ""), (None, "", "t"), (None, None, None)]


def test_fingerprints_ignore_id_and_order(spark):
    rows = [connection("a", "u", {"x": "1", "y": ""}), connection("b", "u", {"y": "", "x": "1"}), connection("b", "u", {"x": "1"}), connection("c", "u")]
    found = {r.conn_id: [] for r in registry.fingerprints(table(spark, "connections", rows)).collect()}
    for r in registry.fingerprints(table(spark, "connections", rows)).collect():
        found[r.conn_id].append(r.fingerprint)
    assert found["a"][0] in found["b"] and len(set(found["b"])) == 2 and found["c"][0] not in found["a"] + found["b"]


def test_urls_and_accounts(spark):
    rows = [connection("a", "jdbc:x ", {"user": "u", "db": None, "a": "é"}, "abfss://c@acct.dfs.x"), connection("b", "jdbc:y", {}, "no account"),
            connection("c", None, None, "x@one@two.y"), connection("d", "jdbc:z", None, "@")]
    connections = table(spark, "connections", rows)
    assert rows_of(registry.connection_urls(connections)) == [
        ("a", "jdbc:x ;a=é;db=;user=u;password=***"), ("b", "jdbc:y;;password=***"), ("c", None), ("d", "jdbc:z;;password=***")]
    assert rows_of(registry.staging_accounts(connections), "conn_id", "account") == [("a", "acct"), ("b", None), ("c", "one"), ("d", "")]


def test_mirrors_meet_their_connections(spark):
    mirrors = table(spark, "mirrors", [mirror("m", "a", "d", "t"), mirror("n", "", "d", "u"), mirror("o", "none", "d", "v")])
    connections = table(spark, "connections", [connection("a", "u2"), connection("a", "u1"), connection("a", "u1"), connection("", "blank")])
    assert rows_of(registry.mirror_connection_join(mirrors, connections), "table_id", "jdbc_url", "n_connections", "orphan") == [
        ("m", "u1", 2, False), ("n", None, 0, True), ("o", None, 0, True)]


def test_lookup_and_history(spark, scratch):
    rows = [mirror("m", "b", "d", "t"), mirror("m", "a", "d", "u"), mirror("M", "a", "d", "t")]
    log = [("m", 0, AT, "WRITE", None, None, None), ("m", 0, AT, "WRITE", None, None, None), ("m", 1, AT, "WRITE", "s", "/p", 5), ("x", 1, AT, "WRITE", "s", "/p", 5)]
    for name, data in (("mirrors", rows), ("refresh_log", log)):
        table(spark, name, data).write.parquet(f"{scratch}/{name}.parquet")
    assert jobs.registry_list(spark, scratch).count() == 3
    assert rows_of(jobs.registry_lookup(spark, scratch)) == [("M", "a", "d", "t", 1), ("m", "a", "d", "u", 2)]
    with pytest.raises(KeyError):
        jobs.registry_lookup(spark, scratch, ["none"])
    assert rows_of(jobs.refresh_history(spark, scratch), "table_id", "version", "n_rows") == [("m", 0, None), ("m", 1, 5)]


def test_matches_of_statements(spark):
    mirrors = table(spark, "mirrors", [mirror("m", "c", "d", "t"), mirror("a", "c", "d", "t"), mirror("b", "c", "default", "u")])
    statements = table(spark, "statements", [(1, "u", AT, "SELECT * FROM x.d.t, u JOIN D.t", ["d.t", ""]), (2, "u", AT, None, None)])
    assert rows_of(reads.mirror_match(statements, mirrors)) == [(1, "D", "t", 0, None), (1, "d", "t", 2, "a"), (1, "default", "", 0, None), (1, "default", "u", 1, "b")]


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet", "orc"])
def test_files_come_back_with_their_folders(spark, scratch, fmt):
    rows = [(1, "a, \"b\"\n c ", "x"), (2, None, "x"), (3, "é", "y")]
    data = spark.createDataFrame(rows, "id long, text string, part string")
    files.write(data, scratch, "out", fmt, ["part"])
    assert rows_of(files.scan(spark, scratch, "out", fmt, data.schema), "id", "text", "part") == rows
