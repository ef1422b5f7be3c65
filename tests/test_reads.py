from datetime import datetime as dt

from table_rows import rows_of, table
from mirrorlake.operators import reads


def _st(stmt_id, sql, at=dt(2024, 3, 10, 10), user="u1", extra=None):
    return (stmt_id, user, at, sql, extra)


def _mirror(table_id, db, name, hour="6", minutes="30"):
    return (table_id, "c1", "dbo.t", db, name, None, hour, minutes, None)


def _log(table_id, version, stamp):
    return (table_id, version, dt(2024, 1, 1), "WRITE", stamp, "p", 1)


def test_statement_reads_use_text_and_extra_tables(spark):
    st = table(spark, "statements", [
        _st(1, "SELECT * FROM core.days JOIN sales.orders ON 1=1"),
        _st(2, "SELECT * FROM days", extra=["`sales`.`orders`", " sales.orders", ""]),
        _st(3, "SELECT 'core.days' FROM other.x"),
    ])
    mirrors = table(spark, "mirrors", [_mirror("m1", "core", "days"), _mirror("m2", "sales", "orders"),
                                       _mirror("m3", "default", "days")])
    got = rows_of(reads.statement_reads(st, mirrors))
    assert got == [(1, "m1"), (1, "m2"), (2, "m2"), (2, "m3")]


def test_refresh_plan_uses_submission_time(spark):
    st = table(spark, "statements", [
        _st(1, "SELECT * FROM core.a JOIN core.b ON 1=1", at=dt(2024, 3, 10, 7)),
        _st(2, "SELECT * FROM core.a", at=dt(2024, 3, 10, 5)),
        _st(1, "SELECT * FROM core.a JOIN core.b ON 1=1", at=dt(2024, 3, 10, 7)),
    ])
    mirrors = table(spark, "mirrors", [_mirror("a", "core", "a"), _mirror("b", "core", "b")])
    log = table(spark, "refresh_log", [_log("a", 1, "2024-03-09 08:00:00"), _log("b", 1, "2024-03-10 06:45:00")])
    # at 07:00 a's stamp predates the 06:30 cutoff; at 05:00 yesterday's cutoff applies and a is fresh
    assert rows_of(reads.refresh_plan(st, mirrors, log)) == [(1, "a")]


def test_salted_join_equals_plain_join_on_a_hot_key(spark):
    from mirrorlake.plans.joins import salted_join

    names = [(i, "core", "hot") for i in range(300)] + [(i, "db", f"t{i % 7}") for i in range(50)]
    big = spark.createDataFrame(names, "stmt_id long, database string, table string")
    small = spark.createDataFrame([("core", "hot", "h"), ("db", "t1", "x"), ("db", "t1", "y")],
                                  "database string, table string, table_id string")
    for how in ("inner", "left"):
        salted = rows_of(salted_join(big, small, ["database", "table"], how, buckets=4),
                         "stmt_id", "database", "table", "table_id")
        plain = rows_of(big.join(small, ["database", "table"], how), "stmt_id", "database", "table", "table_id")
        assert salted == plain


def test_hot_mirrors_topk_orders_by_reach(spark):
    st = table(spark, "statements", [_st(i, "SELECT * FROM core.a") for i in range(5)]
               + [_st(10 + i, "SELECT * FROM core.b") for i in range(3)]
               + [_st(20, "SELECT * FROM core.c")])
    mirrors = table(spark, "mirrors", [_mirror("a", "core", "a"), _mirror("b", "core", "b"),
                                       _mirror("c", "core", "c")])
    got = [tuple(r) for r in reads.hot_mirrors_topk(st, mirrors, k=2).orderBy("rank").collect()]
    assert got == [(1, "core", "a", 5), (2, "core", "b", 3)]


def test_daily_mirrors_read_keeps_one_sketch_a_day(spark):
    both = "SELECT * FROM core.a JOIN core.b ON 1=1"
    st = table(spark, "statements", [_st(1, both), _st(1, both), _st(2, "SELECT * FROM core.a"), _st(3, "SELECT 1"),
                                     _st(4, "SELECT * FROM core.b", at=dt(2024, 3, 11))])
    found = reads.approx_daily_mirrors_read(st, table(spark, "mirrors", [_mirror("a", "core", "a"), _mirror("b", "core", "b")]))
    assert rows_of(found) == [(dt(2024, 3, 10).date(), 2, 2), (dt(2024, 3, 11).date(), 1, 1)]
    sketches = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "approx_count_distinct" in line]
    assert sketches and not any("stmt_id" in line.partition("keys=[")[2].partition("]")[0] for line in sketches)
