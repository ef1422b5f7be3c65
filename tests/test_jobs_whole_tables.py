"""Every batch job runs over the whole smallest tables and the odd copy, with stable columns."""

import inspect

import pytest

from mirrorlake import jobs

JOBS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
              if fn.__module__ == jobs.__name__ and not name.startswith("_"))


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_smallest_and_odd_tables(spark, smallest_dir, odd_dir, scratch, name):
    kwargs = {"out": f"{scratch}/{name}"} if "out" in inspect.signature(getattr(jobs, name)).parameters else {}
    small = getattr(jobs, name)(spark, smallest_dir, **kwargs)
    small.count()
    if kwargs:
        kwargs["out"] += "_odd"
    odd = getattr(jobs, name)(spark, odd_dir, **kwargs)
    odd.count()
    assert small.schema == odd.schema
