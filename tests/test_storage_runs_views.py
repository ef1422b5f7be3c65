from datetime import datetime as dt

from table_rows import rows_of, table
from mirrorlake.operators import runs


def _reg(seq, name, groups, root="abfss://r", kind="key"):
    return (seq, name, kind, root, groups, {}, "scope", "k", dt(2024, 1, 1))


def _file(path, size=10, at=dt(2024, 1, 1), is_dir=False, name="s"):
    return (name, path, size, at, is_dir)


def _poll(run_id, polled, state, result=None, started=None, ended=None, table_id="m", stmt_id=1):
    return (run_id, table_id, stmt_id, dt(2024, 1, 1), polled, state, result, started, ended, None)


def test_run_outcomes_last_poll_wins(spark):
    polls = table(spark, "refresh_runs", [
        _poll(1, dt(2024, 1, 1, 0, 1), "PENDING"),
        _poll(1, dt(2024, 1, 1, 0, 3), "TERMINATED", "SUCCESS", dt(2024, 1, 1, 0, 1), dt(2024, 1, 1, 0, 2, 59)),
        _poll(1, dt(2024, 1, 1, 0, 3), "TERMINATED", "SUCCESS", dt(2024, 1, 1, 0, 1), dt(2024, 1, 1, 0, 2, 59)),
        _poll(2, dt(2024, 1, 1, 0, 5), "RUNNING", None, dt(2024, 1, 1, 0, 4)),
    ])
    got = rows_of(runs.run_outcomes(polls), "run_id", "life_cycle_state", "n_polls", "duration_seconds")
    assert got == [(1, "TERMINATED", 2, 119), (2, "RUNNING", 1, None)]
