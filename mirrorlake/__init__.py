"""mirrorlake: read-through mirroring of JDBC tables into a Parquet lake, on Apache Spark.

Register JDBC connections and the source tables to mirror, each with a daily UTC cutoff, then
run ordinary Spark SQL through :meth:`mirrorlake.plans.engine.Lake.sql`: the mirrors a statement
reads that predate their last cutoff are refreshed as new Parquet snapshots before it runs.

The registries, the refresh log, the query log, run polls and storage listings are all plain
DataFrames; every check and report in :mod:`mirrorlake.operators` is a DataFrame transform that
scales with those tables. Importing the package has no side effects.
"""

__all__ = ["schemas", "tables"]
