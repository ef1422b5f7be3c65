"""Helpers that build small tables and compare rows."""

from mirrorlake import schemas


def table(spark, name, rows):
    """A DataFrame of ``rows`` with the fixed schema of table ``name``."""
    return spark.createDataFrame(rows, schemas.BY_NAME[name])


def rows_of(df, *cols):
    """Sorted list of tuples of ``cols`` (all columns when none given)."""
    cols = cols or df.columns
    return sorted(tuple(r) for r in df.select(*cols).collect())
