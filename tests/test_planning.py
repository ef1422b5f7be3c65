"""Forecasts, what a connection holds up, balance of range reads, kinds of errors, and the order of views."""

from datetime import date, timedelta
from datetime import datetime as dt

from mirrorlake.operators import planning, runs
from table_rows import rows_of, table

AT = dt(2024, 3, 1)


def mirror(table_id, name, conn="c1", db="d"):
    return (table_id, conn, name, db, name, None, "6", "0", None)


def test_forecast_uses_only_earlier_days(spark):
    day = lambda n: dt(2024, 3, 18) + timedelta(days=n, hours=3)
    read = lambda i, n: (i, "u", day(n), "SELECT * FROM d.a, d.other", ["d.a"])
    mirrors = table(spark, "mirrors", [mirror("m", "a"), mirror("n", "a"), mirror("m", "b")])
    found = lambda rows: {(r.day, r.lake_table): (r.n_statements, r.predicted) for r in planning.read_forecast(
        table(spark, "statements", rows), mirrors, "2024-03-18", "2024-03-19", 4).collect()}
    rows = [read(1, -4), read(2, -1), read(2, -1), read(3, 0), read(4, 0), read(5, 2), read(6, -5)]
    assert found(rows) == {(date(2024, 3, 18), "a"): (2, 0.5), (date(2024, 3, 19), "a"): (0, 0.75),
                           (date(2024, 3, 18), "b"): (0, 0.0), (date(2024, 3, 19), "b"): (0, 0.0)}
    assert found(rows[:3])[date(2024, 3, 18), "a"] == (0, 0.5)


def test_impact_follows_views_and_counts_statements_once(spark):
    mirrors = table(spark, "mirrors", [mirror("m", "a"), mirror("m", "a"), mirror("m", "b", "c2"), mirror("x", "c", "")])
    connections = table(spark, "connections", [("c3", "u", None, None, None, None, None, None, None)])
    deps = table(spark, "view_deps", [("v", "one", "d.a"), ("v", "two", "`v`.one"), ("v", "one", "v.two"), ("v", "three", "D.a")])
    said = lambda i, user, text: (i, user, AT + timedelta(i), text, None)
    statements = table(spark, "statements", [said(1, "u", "SELECT * FROM v.two JOIN d.a"), said(1, "u", "SELECT * FROM v.two JOIN d.a"),
                                             said(2, "w", "SELECT * FROM d.b"), said(3, "w", "SELECT * FROM v.one"), said(4, "w", "SELECT * FROM v.three")])
    assert rows_of(planning.connection_impact(connections, mirrors, deps, statements)) == [
        ("", 1, 0, 0, 0, None), ("c1", 1, 2, 2, 2, AT + timedelta(3)), ("c2", 1, 0, 1, 1, AT + timedelta(2)), ("c3", 0, 0, 0, 0, None)]


def test_balance_takes_the_last_attempt_that_read(spark):
    part = lambda path, no, attempt, n: ("m", 1, path, no, attempt, None, None, None, None, n, AT, None)
    rows = [part("p", 0, 1, 10), part("p", 0, 2, 30), part("p", 0, 2, 30), part("p", 1, 1, 10), part("p", 1, 2, None), part("p", 2, 1, None), part("q", 0, 1, 0)]
    found = planning.partition_balance(table(spark, "copy_partitions", rows))
    assert rows_of(found, "path", "partition_no", "n_rows", "n_partitions", "refresh_rows", "skew") == [
        ("p", 0, 30, 2, 40, 1.5), ("p", 1, 10, 2, 40, 0.5), ("q", 0, 0, 1, 0, None)]


def test_errors_are_grouped_by_kind(spark):
    run = lambda i, table_id, message, result="FAILED": (i, table_id, None, AT + timedelta(i), AT, "TERMINATED", result, AT, AT, message)
    rows = [run(1, "a", "Task 7 in stage 12.0 of dbo.T41\nat x"), run(2, "b", "Task 8 in stage 1.5 of dbo.T_9x"), run(2, "b", "Task 8 in stage 1.5 of dbo.T_9x"),
            run(3, "a", None), run(4, "a", ""), run(5, "a", "Task 7", "SUCCESS")]
    found = {r.error_kind: tuple(r)[1:] for r in runs.error_groups(table(spark, "refresh_runs", rows)).collect()}
    assert found == {"Task # in stage #.# of dbo.#": (2, 2, AT + timedelta(1), AT + timedelta(2)), None: (1, 1, AT + timedelta(3), AT + timedelta(3)),
                     "": (1, 1, AT + timedelta(4), AT + timedelta(4))}
