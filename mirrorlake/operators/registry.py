"""Checks and reports over the connection and mirror registries.

Registries are append-only and dirty (re-registrations, shared ids, orphans); these transforms
find what registration should have refused and summarise how registries are used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorlake.functions.config import (
    config_fingerprint, connection_url, sorted_map, staging_account,
)
from mirrorlake.functions.schedule import minute_of_day, typed_int

MIRROR_COLUMNS = ["table_id", "conn_id", "source_table", "lake_db", "lake_table", "lake_location",
                  "etl_hour", "etl_minutes", "read_options"]


def with_fingerprint(connections: DataFrame) -> DataFrame:
    return connections.withColumn("fingerprint", config_fingerprint())


def fingerprints(connections: DataFrame) -> DataFrame:
    """Rows per distinct (conn_id, fingerprint)."""
    return (with_fingerprint(connections).groupBy("conn_id", "fingerprint")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def connection_urls(connections: DataFrame) -> DataFrame:
    """Full JDBC URL of each connection with the password masked."""
    return connections.select(
        "conn_id", connection_url(F.col("jdbc_url"), F.col("jdbc_options")).alias("url")).distinct()


def staging_accounts(connections: DataFrame) -> DataFrame:
    """Storage account named by each connection's staging location."""
    return (connections.select("conn_id", "staging_uri").distinct()
            .withColumn("account", staging_account(F.col("staging_uri"))))


def duplicate_connections(connections: DataFrame) -> DataFrame:
    """Fingerprints saved under more than one id."""
    return (
        with_fingerprint(connections).groupBy("fingerprint").agg(
            F.count_distinct("conn_id").alias("n_ids"), F.count(F.lit(1)).alias("n_rows"),
            F.array_sort(F.collect_set("conn_id")).alias("conn_ids"))
        .filter(F.col("n_ids") > 1)
        .select("fingerprint", "n_ids", "n_rows", "conn_ids")
    )


def duplicate_mirrors(mirrors: DataFrame) -> DataFrame:
    """(source, lake name) triples registered more than once."""
    return (
        mirrors.groupBy("source_table", "lake_db", "lake_table").agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_distinct("table_id").alias("n_ids"),
            F.array_sort(F.collect_set("table_id")).alias("table_ids"))
        .filter(F.col("n_rows") > 1)
    )


def lake_name_conflicts(mirrors: DataFrame) -> DataFrame:
    """Case-insensitive lake names claimed by two or more distinct sources."""
    return (
        mirrors.select(F.lower("lake_db").alias("lake_db"), F.lower("lake_table").alias("lake_table"),
                       "source_table").distinct()
        .groupBy("lake_db", "lake_table").agg(
            F.count(F.lit(1)).alias("n_sources"), F.array_sort(F.collect_list("source_table")).alias("sources"))
        .filter(F.col("n_sources") > 1)
    )


def shared_table_ids(mirrors: DataFrame) -> DataFrame:
    """Mirror ids carried by rows for two or more distinct lake tables."""
    return (
        mirrors.select("table_id", "lake_db", "lake_table").distinct()
        .groupBy("table_id").agg(
            F.count(F.lit(1)).alias("n_tables"),
            F.array_sort(F.collect_list(F.concat_ws(".", "lake_db", "lake_table"))).alias("lake_names"))
        .filter(F.col("n_tables") > 1)
    )


def mirror_connection_join(mirrors: DataFrame, connections: DataFrame) -> DataFrame:
    """Every mirrors row with one matching connection URL and the number of connection rows."""
    per_conn = (
        connections.select("conn_id", "jdbc_url", "jdbc_options", "password_scope", "password_key",
                           "storage_scope", "storage_key", "staging_uri", "probe_query")
        .filter(F.trim(F.col("conn_id")) != "")
        .withColumn("jdbc_options", F.map_entries(sorted_map(F.col("jdbc_options"))))
        .distinct()
        .groupBy("conn_id").agg(F.count(F.lit(1)).alias("n_connections"),
                                F.min("jdbc_url").alias("jdbc_url"))
    )
    return (
        mirrors.select("table_id", "conn_id", "lake_db", "lake_table")
        .join(per_conn, "conn_id", "left")
        .select("table_id", "conn_id", "lake_db", "lake_table", "jdbc_url",
                F.coalesce("n_connections", F.lit(0)).alias("n_connections"),
                F.col("n_connections").isNull().alias("orphan"))
    )


def connection_usage(mirrors: DataFrame, connections: DataFrame, refresh_log: DataFrame) -> DataFrame:
    """Mirrors and recorded refreshes per connection id, and whether the id is registered."""
    known = connections.select("conn_id").distinct().withColumn("known", F.lit(True))
    ids = mirrors.select("conn_id", "table_id").distinct()
    refreshes = refresh_log.filter(F.col("path").isNotNull()).select("table_id", "version").distinct()
    n_mirrors = ids.groupBy("conn_id").agg(F.count(F.lit(1)).alias("n_mirrors"))
    n_refreshes = (ids.join(refreshes, "table_id").select("conn_id", "table_id", "version").distinct()
                   .groupBy("conn_id").agg(F.count(F.lit(1)).alias("n_refreshes")))
    all_ids = mirrors.select("conn_id").union(connections.select("conn_id")).distinct()
    return (
        all_ids.join(n_mirrors, "conn_id", "left").join(n_refreshes, "conn_id", "left")
        .join(known, "conn_id", "left")
        .select("conn_id", F.coalesce("n_mirrors", F.lit(0)).alias("n_mirrors"),
                F.coalesce("n_refreshes", F.lit(0)).alias("n_refreshes"),
                F.coalesce("known", F.lit(False)).alias("known"))
    )


def cutoff_load(mirrors: DataFrame) -> DataFrame:
    """Mirrors falling due at each minute of the day."""
    return (
        mirrors.select("table_id", "etl_hour", "etl_minutes").distinct()
        .filter(typed_int(F.col("etl_hour")).isNotNull() & typed_int(F.col("etl_minutes")).isNotNull())
        .withColumn("minute_of_day", minute_of_day(F.col("etl_hour"), F.col("etl_minutes")))
        .filter(F.col("minute_of_day").isNotNull())
        .groupBy("minute_of_day").agg(F.count(F.lit(1)).alias("n_mirrors"))
    )


def registry_lookup(mirrors: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One registry row per looked-up id, with the number of rows carrying it."""
    found = mirrors.groupBy("table_id").agg(
        F.min_by(F.struct("conn_id", "lake_db", "lake_table"), F.struct("conn_id", "lake_db", "lake_table")).alias("r"),
        F.count(F.lit(1)).alias("n_matches"))
    if ids is not None:
        found = found.join(ids.select("table_id").distinct(), "table_id", "left_semi")
    return found.select("table_id", "r.conn_id", "r.lake_db", "r.lake_table", "n_matches")


def refresh_history(refresh_log: DataFrame, mirrors: DataFrame) -> DataFrame:
    """Distinct log rows of registered mirror ids, stamped or not."""
    from mirrorlake.operators.freshness import LOG_COLUMNS

    return (refresh_log.select(*LOG_COLUMNS).distinct()
            .join(mirrors.select("table_id").distinct(), "table_id", "left_semi"))


def distinct_mirror_rows(mirrors: DataFrame) -> DataFrame:
    """Distinct registry rows, maps compared by content whatever their key order."""
    keyed = mirrors.withColumn("_opts", sorted_map(F.col("read_options")))
    return (
        keyed.groupBy(*[c for c in MIRROR_COLUMNS if c != "read_options"], F.map_entries("_opts").alias("_k"))
        .agg(F.first("read_options").alias("read_options"))
        .select(*MIRROR_COLUMNS)
    )


def surviving_rows(mirrors: DataFrame, ids: DataFrame) -> DataFrame:
    """Registry rows, repeats kept, whose table_id is not among ``ids``."""
    return mirrors.join(ids.select("table_id").distinct(), "table_id", "left_anti").select(*MIRROR_COLUMNS)


def orphan_ids(mirrors: DataFrame, connections: DataFrame) -> DataFrame:
    """Ids of mirrors rows whose conn_id names no connection."""
    return (mirrors.join(connections.select("conn_id").distinct(), "conn_id", "left_anti")
            .select("table_id").distinct())


# Mirrors falling due per minute of the day, in plain SQL over a table named mirrors (DuckDB
# dialect); tests compare cutoff_load with it.
CUTOFF_LOAD_SQL = r"""
WITH s AS (SELECT DISTINCT table_id, etl_hour, etl_minutes FROM mirrors),
t AS (SELECT regexp_replace(etl_hour, '^\s+|\s+$', '', 'g') AS h,
             regexp_replace(etl_minutes, '^\s+|\s+$', '', 'g') AS m FROM s)
SELECT CAST(((60 * CAST(h AS BIGINT) + CAST(m AS BIGINT)) % 1440 + 1440) % 1440 AS INTEGER) AS minute_of_day,
       count(*) AS n_mirrors
FROM t
WHERE regexp_full_match(h, '[+-]?[0-9]+') AND regexp_full_match(m, '[+-]?[0-9]+')
GROUP BY 1
"""
