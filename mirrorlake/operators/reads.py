"""What the query log reads: names per statement, matches to mirrors, refresh plans and usage.

The query log is the largest table, so each report reads it once: names are extracted by column
expressions, and what else a report needs of a statement is carried along with them.  A submission
that was retried repeats its whole row, so those columns tell no more rows apart.  One mirror may be
read by a large share of all statements; joins of reads to the registry therefore go through
:func:`mirrorlake.plans.joins.salted_join`, or follow after counting by name.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mirrorlake.functions.identifiers import name_parts
from mirrorlake.functions.schedule import DEFAULT_NOW, cutoff_before, cutoff_offset, now_literal
from mirrorlake.functions.sqlnames import read_names
from mirrorlake.functions.stamps import parse_stamp
from mirrorlake.operators.freshness import REASONS, latest_refresh, staleness
from mirrorlake.plans.joins import salted_join


def statement_tables(statements: DataFrame) -> DataFrame:
    """Distinct (stmt_id, name) of relations each statement's SQL text reads."""
    return statements.select("stmt_id", F.explode(read_names(F.col("sql_text"))).alias("name")).distinct()


def statement_names(statements: DataFrame, *carried: str) -> DataFrame:
    """Distinct (stmt_id, database, table) each statement reads: named in its text or passed as extra tables.

    ``carried`` are further columns of the statement.
    """
    no_names = F.array().cast("array<string>")
    names = F.concat(F.coalesce(read_names(F.col("sql_text")), no_names), F.coalesce("extra_tables", no_names))
    return (
        statements.select("stmt_id", *carried, F.explode(names).alias("raw"))
        .select("stmt_id", *carried, name_parts(F.col("raw")).alias("p"))
        .select("stmt_id", *carried, F.col("p.database").alias("database"), F.col("p.table").alias("table"))
        .distinct()
    )


def mirror_keys(mirrors: DataFrame) -> DataFrame:
    return mirrors.select(F.col("lake_db").alias("database"), F.col("lake_table").alias("table"),
                          "table_id").distinct()


def statement_reads(statements: DataFrame, mirrors: DataFrame, *carried: str) -> DataFrame:
    """Distinct (stmt_id, table_id) pairs: a statement reads a mirror whose lake name it names."""
    names = statement_names(statements, *carried).filter(F.col("database").isNotNull() & F.col("table").isNotNull())
    return salted_join(names, mirror_keys(mirrors), ["database", "table"], "inner").select(
        "stmt_id", *carried, "table_id").distinct()


def mirror_match(statements: DataFrame, mirrors: DataFrame) -> DataFrame:
    """Every name a statement reads with the number of mirrors it matches and one of their ids."""
    names = statement_names(statements)
    matched = salted_join(names, mirror_keys(mirrors), ["database", "table"], "left")
    return matched.groupBy("stmt_id", "database", "table").agg(
        F.count_distinct("table_id").alias("n_matches"), F.min("table_id").alias("table_id"))


def refresh_plan(statements: DataFrame, mirrors: DataFrame, refresh_log: DataFrame) -> DataFrame:
    """Per statement, the mirrors it reads that are stale at its own submission time."""
    last = latest_refresh(refresh_log).select("table_id", parse_stamp(F.col("stamp")).alias("refreshed_at"))
    schedules = mirrors.select("table_id", cutoff_offset(F.col("etl_hour"), F.col("etl_minutes")).alias("offset")).distinct()
    cutoff = cutoff_before(F.col("now"), F.col("offset"))
    # The texts of schedules and stamps are read once for each mirror, not for each statement.
    due = cutoff.isNull() | F.col("refreshed_at").isNull() | ((F.col("now") > cutoff) & (cutoff > F.col("refreshed_at")))
    reads = statement_reads(statements, mirrors, "submitted_at").withColumnRenamed("submitted_at", "now")
    return (salted_join(reads, schedules.join(last, "table_id", "left"), ["table_id"])
            .where(due).select("stmt_id", "table_id").distinct())


def workload_refresh_plan(statements: DataFrame, mirrors: DataFrame, refresh_log: DataFrame,
                          start=None, end=None, now=DEFAULT_NOW) -> DataFrame:
    """Distinct stale mirrors read by statements submitted in [start, end), to refresh once."""
    window = statements
    if start is not None:
        window = window.filter(F.col("submitted_at") >= now_literal(start))
    if end is not None:
        window = window.filter(F.col("submitted_at") < now_literal(end))
    reads = statement_reads(window, mirrors)
    order = F.array_position(F.array(*[F.lit(r) for r in REASONS]), F.col("reason"))
    verdicts = (
        staleness(mirrors, refresh_log, now).filter("stale")
        .groupBy("table_id").agg(F.min_by("reason", order).alias("reason"))
    )
    return (
        reads.groupBy("table_id").agg(F.count(F.lit(1)).alias("n_statements"))
        .join(verdicts, "table_id")
    )


def unregistered_references(statements: DataFrame, mirrors: DataFrame, view_deps: DataFrame) -> DataFrame:
    """Names statements read that match no mirror and no known view, by reach."""
    named = (
        statement_names(statements, "user_name", "submitted_at")
        .filter(F.col("database").isNotNull() & F.col("table").isNotNull())
        .groupBy("database", "table").agg(
            F.count_distinct("stmt_id").alias("n_statements"), F.count_distinct("user_name").alias("n_users"),
            F.min("submitted_at").alias("first_seen"))
    )
    views = view_deps.select(F.col("view_db").alias("database"), F.col("view_name").alias("table"))
    return (
        named.join(mirror_keys(mirrors).select("database", "table"), ["database", "table"], "left_anti")
        .join(views, ["database", "table"], "left_anti")
    )


def _reads_with_users(statements: DataFrame, mirrors: DataFrame) -> DataFrame:
    return statement_reads(statements, mirrors, "user_name", "submitted_at")


def mirror_usage(statements: DataFrame, mirrors: DataFrame) -> DataFrame:
    """Per registered mirror id: statements and users reading it and the latest read."""
    usage = _reads_with_users(statements, mirrors).groupBy("table_id").agg(
        F.count_distinct("stmt_id").alias("n_statements"), F.count_distinct("user_name").alias("n_users"),
        F.max("submitted_at").alias("last_read"))
    return (
        mirrors.select("table_id").distinct().join(usage, "table_id", "left")
        .select("table_id", F.coalesce("n_statements", F.lit(0)).alias("n_statements"),
                F.coalesce("n_users", F.lit(0)).alias("n_users"), "last_read")
    )


def approx_mirror_readers(statements: DataFrame, mirrors: DataFrame, bits: int = 12) -> DataFrame:
    """Sketched number of distinct users per mirror read at least once; small counts are exact."""
    return _reads_with_users(statements, mirrors).groupBy("table_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_name", bits)).alias("approx_users"))


def approx_daily_mirrors_read(statements: DataFrame, mirrors: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day, an estimate of distinct mirrors read and the exact number of reading statements."""
    # Each statement counts at the first of its mirrors: counted as distinct ids beside the estimate, every
    # statement would carry a sketch of its own.
    return (
        statement_reads(statements, mirrors, "submitted_at")
        .groupBy(F.col("submitted_at").cast("date").alias("day"), "stmt_id").agg(F.collect_set("table_id").alias("ids"))
        .select("day", "stmt_id", F.posexplode_outer("ids").alias("n", "table_id"))
        .groupBy("day").agg(F.approx_count_distinct("table_id", rsd).alias("approx_mirrors"),
                            F.count(F.when(F.coalesce("n", F.lit(0)) == 0, F.col("stmt_id"))).alias("n_statements"))
    )


def hot_mirrors_topk(statements: DataFrame, mirrors: DataFrame, k: int = 20) -> DataFrame:
    """The k lake names read by the most distinct statements, each counted by the name itself."""
    per_name = statement_names(statements).groupBy("database", "table").agg(F.count("*").alias("n_statements"))
    names = mirrors.select(F.col("lake_db").alias("database"), F.col("lake_table").alias("table")).distinct()
    counts = per_name.join(names, ["database", "table"]).select(
        F.col("database").alias("lake_db"), F.col("table").alias("lake_table"), "n_statements")
    top = counts.orderBy(F.col("n_statements").desc(), "lake_db", "lake_table").limit(k)
    w = Window.orderBy(F.col("n_statements").desc(), "lake_db", "lake_table")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "lake_db", "lake_table", "n_statements")


def unused_mirrors(statements: DataFrame, mirrors: DataFrame, view_deps: DataFrame,
                   start="2024-03-01 00:00:00", end="2024-04-01 00:00:00") -> DataFrame:
    """Registered mirrors no statement in [start, end) read, directly or through views."""
    from mirrorlake.operators.views import view_dependency_closure

    window = statements.filter((F.col("submitted_at") >= now_literal(start))
                               & (F.col("submitted_at") < now_literal(end)))
    names = statement_names(window).select("database", "table").distinct()
    direct = names.join(mirror_keys(mirrors), ["database", "table"]).select("table_id")
    closure = view_dependency_closure(view_deps, mirrors).select(
        F.col("view_db").alias("database"), F.col("view_name").alias("table"), "table_id")
    via_views = names.join(closure, ["database", "table"]).select("table_id")
    read = direct.union(via_views).distinct()
    return (mirrors.select("table_id", "lake_db", "lake_table").distinct()
            .join(read, "table_id", "left_anti"))
