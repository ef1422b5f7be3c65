from datetime import datetime as dt

from table_rows import table
from mirrorlake.operators.duration_model import duration_model, training_rows


def _poll(run_id, table_id, started, seconds):
    from datetime import timedelta

    return (run_id, table_id, 1, started, started + timedelta(seconds=seconds + 5), "TERMINATED", "SUCCESS",
            started, started + timedelta(seconds=seconds), None)


def _log(table_id, version, stamp, n_rows):
    return (table_id, version, dt(2024, 3, 1), "WRITE", stamp, "p", n_rows)


def test_runs_take_the_latest_copy_at_or_before_their_start(spark):
    polls = table(spark, "refresh_runs", [
        _poll(1, "a", dt(2024, 3, 1, 6), 60), _poll(2, "a", dt(2024, 3, 2, 6), 90),
        _poll(3, "a", dt(2024, 2, 1, 6), 30), _poll(4, "b", dt(2024, 3, 1, 7), 10)])
    log = table(spark, "refresh_log", [
        _log("a", 1, "2024-03-01 06:00:00", 100), _log("a", 2, "2024-03-01 12:00:00", 200),
        _log("a", 3, "junk", 999), _log("b", 1, "2024-03-01 06:59:59", 5)])
    mirrors = table(spark, "mirrors", [("a", "c1", "s", "d", "a", None, "6", "0", None),
                                       ("b", "c2", "s", "d", "b", None, "7", "0", None)])
    got = sorted((r.run_id, r.conn_id, r.hour, r.n_rows, r.duration_seconds)
                 for r in training_rows(polls, log, mirrors).collect())
    assert got == [(1, "c1", 6, 100, 60), (2, "c1", 6, 200, 90), (4, "c2", 7, 5, 10)]


def test_model_learns_a_size_driven_duration(spark):
    from datetime import timedelta

    polls, log = [], []
    for i in range(300):
        rows = 1000 * (1 + i % 50)
        start = dt(2024, 1, 1) + timedelta(hours=i)
        log.append(_log(f"m{i % 30}", i, start.strftime("%Y-%m-%d %H:%M:%S"), rows))
        polls.append(_poll(i, f"m{i % 30}", start, rows // 100))
    mirrors = table(spark, "mirrors", [(f"m{j}", "c1", "s", "d", f"t{j}", None, "6", "0", None) for j in range(30)])
    out = {(r.model, r.split): r for r in duration_model(
        table(spark, "refresh_runs", polls), table(spark, "refresh_log", log), mirrors).collect()}
    assert out[("linear", "held_out")].rmse_log < 0.5 * out[("mean", "held_out")].rmse_log


def test_model_takes_mirrors_without_a_connection(spark):
    polls = [_poll(i, f"m{i % 3}", dt(2024, 1, 1 + i % 28, 6), 60 + i) for i in range(60)]
    log = [_log(f"m{j}", 1, "2024-01-01 00:00:00", 100 * (1 + j)) for j in range(3)]
    mirrors = table(spark, "mirrors", [(f"m{j}", conn, "s", "d", f"t{j}", None, "6", "0", None) for j, conn in enumerate(["", "c1", "c2"])])
    out = duration_model(table(spark, "refresh_runs", polls), table(spark, "refresh_log", log), mirrors).collect()
    assert {r.split: r.n_runs for r in out if r.model == "linear"}.keys() == {"train", "held_out"}
    assert sum(r.n_runs for r in out if r.model == "linear") == 60
