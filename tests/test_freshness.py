from datetime import datetime as dt

from pyspark.sql import functions as F

from table_rows import rows_of, table
from mirrorlake.functions.schedule import previous_cutoff, now_literal, field_problem
from mirrorlake.functions.stamps import parse_stamp
from mirrorlake.operators import freshness


def _log(table_id, version, stamp, path=None, n_rows=None, logged_at=dt(2024, 1, 1)):
    return (table_id, version, logged_at, "WRITE", stamp, path, n_rows)


def _mirror(table_id, hour, minutes, db="lake", name=None):
    return (table_id, "c1", "dbo.t", db, name or table_id, None, hour, minutes, None)


def test_parse_stamp_accepts_only_real_stamps(spark):
    cases = {
        "2024-03-01 06:30:00": dt(2024, 3, 1, 6, 30),
        "2024-3-1 6:30:00": dt(2024, 3, 1, 6, 30),
        "2024-03-01  06:30:00": dt(2024, 3, 1, 6, 30),
        "2024-03-01T06:30:00Z": None,
        "2024-03-01": None,
        "junk": None,
        "": None,
        " 2024-03-01 06:30:00": None,
        "2024-02-30 01:00:00": None,
        "2024-03-01 24:00:00": None,
        "2024-03-01 06:30:00.5": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.p for r in df.select("s", parse_stamp(F.col("s")).alias("p")).collect()}
    assert got == cases


def test_previous_cutoff_rules(spark):
    now = "2024-03-10 10:00:00"
    cases = [
        ("6", "30", dt(2024, 3, 10, 6, 30)),
        ("06", "05", dt(2024, 3, 10, 6, 5)),
        ("10", "0", dt(2024, 3, 9, 10, 0)),       # a cutoff equal to now is not before it
        ("11", "0", dt(2024, 3, 9, 11, 0)),
        ("0", "90", dt(2024, 3, 10, 1, 30)),      # minutes roll over
        ("30", "0", dt(2024, 3, 10, 6, 0)),       # hour 30 is tomorrow 06:00, a day back
        (" 7", "0", dt(2024, 3, 10, 7, 0)),
        ("6.5", "0", None),
        ("", "0", None),
        (None, "0", None),
        ("-1", "0", dt(2024, 3, 9, 23, 0)),
    ]
    df = spark.createDataFrame([(h, m) for h, m, _ in cases], "h string, m string")
    got = df.select("h", "m", previous_cutoff(now_literal(now), F.col("h"), F.col("m")).alias("c")).collect()
    assert [(r.h, r.m, r.c) for r in got] == cases


def test_field_problem_names_first_problem(spark):
    df = spark.createDataFrame([("",), (" 7",), ("6.5",), ("24",), ("23",), ("007",), (None,)], "v string")
    got = [r.p for r in df.select(field_problem(F.col("v"), 23).alias("p")).collect()]
    assert got == ["blank", "not_integer", "not_integer", "out_of_range", None, "not_integer", "blank"]


def test_latest_refresh_takes_highest_stamped_version(spark):
    log = table(spark, "refresh_log", [
        _log("a", 0, None),
        _log("a", 1, "2024-03-01 07:00:00", "p1", 5),
        _log("a", 2, "2024-02-01 07:00:00", "p2", 6),   # higher version, older stamp: it wins
        _log("a", 3, None),                            # not a refresh
        _log("a", 2, "2024-02-01 07:00:00", "p2", 6),   # repeated row
        _log("b", 1, "junk"),
    ])
    got = rows_of(freshness.latest_refresh(log))
    assert got == [("a", 2, "2024-02-01 07:00:00"), ("b", 1, "junk")]


def test_staleness_reasons(spark):
    mirrors = table(spark, "mirrors", [
        _mirror("fresh", "6", "30"), _mirror("overdue", "6", "30"), _mirror("never", "6", "30"),
        _mirror("badsched", "6.5", "30"), _mirror("badstamp", "6", "30"), _mirror("equal", "6", "30"),
        _mirror("fresh", "6", "30"),
    ])
    log = table(spark, "refresh_log", [
        _log("fresh", 1, "2024-03-10 08:00:00"),
        _log("overdue", 1, "2024-03-09 08:00:00"),
        _log("badsched", 1, "2024-03-10 08:00:00"),
        _log("badstamp", 1, "2024-03-10T08:00:00"),
        _log("equal", 1, "2024-03-10 06:30:00"),
        _log("orphan", 1, "2024-03-10 06:30:00"),
    ])
    got = {r.table_id: r.reason for r in freshness.staleness(mirrors, log, "2024-03-10 10:00:00").collect()}
    assert got == {"fresh": "fresh", "overdue": "overdue", "never": "never_refreshed",
                   "badsched": "bad_schedule", "badstamp": "bad_stamp", "equal": "fresh"}


def test_refresh_log_gaps_and_served_snapshot(spark):
    log = table(spark, "refresh_log", [
        _log("a", 0, None), _log("a", 3, "2024-03-01 07:00:00", "p3", 1), _log("a", 5, None, None),
        _log("b", 1, "2024-03-01 07:00:00", "q1", 2),
    ])
    gaps = rows_of(freshness.refresh_log_gaps(log))
    assert gaps == [("a", 1), ("a", 2), ("a", 4), ("b", 0)]
    served = rows_of(freshness.served_snapshots(log), "table_id", "version", "path")
    assert served == [("a", 3, "p3"), ("b", 1, "q1")]


def test_staleness_matches_brute_force_on_odd_tables(spark, odd_dir):
    from mirrorlake.tables import Tables

    t = Tables(spark, odd_dir)
    now = "2024-03-15 12:00:00"
    got = {(r.table_id, r.etl_hour, r.etl_minutes): r.reason
           for r in freshness.staleness(t.mirrors, t.refresh_log, now).collect()}
    log = t.refresh_log.collect()
    # Rows sharing an id's highest stamped version may disagree; any of their stamps is allowed.
    stamps = {}
    for r in log:
        if r.stamp is None:
            continue
        version, texts = stamps.get(r.table_id, (None, set()))
        if version is None or r.version > version:
            stamps[r.table_id] = (r.version, {r.stamp})
        elif r.version == version:
            texts.add(r.stamp)
    import re
    from datetime import timedelta

    def parse(s):
        m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\s+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})", s)
        if not m:
            return None
        try:
            return dt(*map(int, m.groups()))
        except ValueError:
            return None

    def as_int(s):
        s = s.strip() if s is not None else None
        return int(s) if s is not None and re.fullmatch(r"[+-]?[0-9]+", s) else None

    n = dt(2024, 3, 15, 12)
    want = {}
    for m in t.mirrors.collect():
        h, mi = as_int(m.etl_hour), as_int(m.etl_minutes)
        cutoff = None
        if h is not None and mi is not None:
            c = dt(2024, 3, 15) + timedelta(minutes=60 * h + mi)
            cutoff = c - timedelta(days=1) if c >= n else c
        allowed = set()
        for last in stamps.get(m.table_id, (None, {None}))[1]:
            if last is None:
                allowed.add("never_refreshed")
            elif cutoff is None:
                allowed.add("bad_schedule")
            elif parse(last) is None:
                allowed.add("bad_stamp")
            elif cutoff > parse(last):
                allowed.add("overdue")
            else:
                allowed.add("fresh")
        want[(m.table_id, m.etl_hour, m.etl_minutes)] = allowed
    assert got.keys() == want.keys()
    assert all(got[k] in want[k] for k in got)
