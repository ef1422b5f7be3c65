"""Looking ahead: expected reads of each lake table, what a connection holds up, balance of range reads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mirrorlake.operators.reads import statement_names
from mirrorlake.operators.views import reference_edges, view_reach
from mirrorlake.plans.joins import salted_join

#: Days whose mean is the forecast of the next one.
FORECAST_DAYS = 28


def read_forecast(statements: DataFrame, mirrors: DataFrame, first: str = "2024-03-18", last: str = "2024-03-31",
                  days: int = FORECAST_DAYS) -> DataFrame:
    """Per day from ``first`` to ``last`` and lake table: statements that read it, and how many were ``predicted``.

    The forecast is the table's mean over the ``days`` before, so nothing of the day itself or later
    enters it.  Statements are counted by name and day before they meet the registry.
    """
    name = ["lake_db", "lake_table"]
    counts = (statement_names(statements, "submitted_at").where(F.col("submitted_at") < F.lit(last).cast("date") + F.expr("INTERVAL 1 DAY"))
              .groupBy(F.col("submitted_at").cast("date").alias("day"), F.col("database").alias("lake_db"), F.col("table").alias("lake_table"))
              .agg(F.count_distinct("stmt_id").alias("n")))
    tables = mirrors.select(*name).distinct()
    wanted = tables.select(F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day"), *name, F.lit(0).cast("long").alias("n"))
    series = counts.join(tables, name, "left_semi").select("day", *name, "n").unionByName(wanted).groupBy("day", *name).agg(F.sum("n").alias("n_statements"))
    before = Window.partitionBy(*name).orderBy(F.datediff("day", F.lit("1970-01-01").cast("date"))).rangeBetween(-days, -1)
    return (series.withColumn("predicted", F.coalesce(F.sum("n_statements").over(before), F.lit(0)) / days)
            .where(F.col("day") >= F.lit(first).cast("date")))


def connection_impact(connections: DataFrame, mirrors: DataFrame, view_deps: DataFrame, statements: DataFrame) -> DataFrame:
    """What would break without each connection: its lake tables, the views over them, statements and users of either.

    Each statement counts once for a connection.
    """
    tables = mirrors.select("conn_id", F.col("lake_db").alias("database"), F.col("lake_table").alias("table")).distinct()
    direct = reference_edges(view_deps).join(tables, ["database", "table"]).select("conn_id", "view_db", "view_name").distinct()
    through = view_reach(view_deps).join(direct.select("conn_id", F.col("view_db").alias("to_db"), F.col("view_name").alias("to_name")),
                                         ["to_db", "to_name"]).select("conn_id", "view_db", "view_name")
    views = direct.union(through).distinct()
    relied = tables.union(views).distinct()
    names = statement_names(statements, "user_name", "submitted_at").where("database IS NOT NULL AND table IS NOT NULL")
    reads = salted_join(names, relied, ["database", "table"]).select("conn_id", "stmt_id", "user_name", "submitted_at").distinct()
    count = lambda df, name: df.groupBy("conn_id").agg(F.count(F.lit(1)).alias(name))
    used = reads.groupBy("conn_id").agg(F.count_distinct("stmt_id").alias("n_statements"), F.count_distinct("user_name").alias("n_users"),
                                        F.max("submitted_at").alias("last_read"))
    found = mirrors.select("conn_id").union(connections.select("conn_id")).distinct()
    for part in (count(tables, "n_tables"), count(views, "n_views"), used):
        found = found.join(part, "conn_id", "left")
    return found.select("conn_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_tables", "n_views", "n_statements", "n_users")), "last_read")


def partition_balance(copy_partitions: DataFrame) -> DataFrame:
    """Rows that each range of a copy read in its last successful attempt, against an even share (``skew`` 1)."""
    read = ["table_id", "version", "lower_key", "upper_key", "min_key", "max_key", "n_rows"]
    last = (copy_partitions.where("n_rows IS NOT NULL").groupBy("path", "partition_no")
            .agg(F.max_by(F.struct(*read), "attempt").alias("r")).select("path", "partition_no", "r.*"))
    copy = Window.partitionBy("path")
    return (last.withColumn("n_partitions", F.count(F.lit(1)).over(copy)).withColumn("refresh_rows", F.sum("n_rows").over(copy))
            .withColumn("skew", F.when(F.col("refresh_rows") > 0, F.col("n_rows") * F.col("n_partitions") / F.col("refresh_rows"))))
