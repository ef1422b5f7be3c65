"""Batch jobs over a folder of lake tables: each takes ``(spark, folder)`` and returns a DataFrame.

A job reads the registry, log and listing tables it needs from ``folder`` and applies the
operator of the same name; keyword arguments expose the operator's parameters.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorlake.functions.identifiers import name_parts
from mirrorlake.functions.schedule import DEFAULT_NOW
from mirrorlake.operators import freshness, planning, reads, registry, runs, storage, views
from mirrorlake.sources import files, lake
from mirrorlake.tables import Tables


def previous_cutoff(spark: SparkSession, folder: str, now=DEFAULT_NOW) -> DataFrame:
    return freshness.cutoffs(Tables(spark, folder).mirrors, now)


def refresh_stamp(spark: SparkSession, folder: str) -> DataFrame:
    return freshness.stamp_values(Tables(spark, folder).refresh_log)


def latest_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return freshness.latest_refresh(Tables(spark, folder).refresh_log)


def staleness(spark: SparkSession, folder: str, now=DEFAULT_NOW) -> DataFrame:
    t = Tables(spark, folder)
    return freshness.staleness(t.mirrors, t.refresh_log, now)


def freshness_report(spark: SparkSession, folder: str, now=DEFAULT_NOW) -> DataFrame:
    t = Tables(spark, folder)
    return freshness.freshness_report(t.mirrors, t.refresh_log, now)


def mirror_status(spark: SparkSession, folder: str, now=DEFAULT_NOW) -> DataFrame:
    t = Tables(spark, folder)
    return freshness.mirror_status(t.mirrors, t.connections, t.refresh_log, now)


def late_log_rows(spark: SparkSession, folder: str) -> DataFrame:
    return freshness.late_log_rows(Tables(spark, folder).refresh_log)


def refresh_log_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return freshness.refresh_log_gaps(Tables(spark, folder).refresh_log)


def snapshot_retention(spark: SparkSession, folder: str, now=DEFAULT_NOW, keep_days: int = 7) -> DataFrame:
    return freshness.snapshot_retention(Tables(spark, folder).refresh_log, now, keep_days)


def mirror_size_trend(spark: SparkSession, folder: str) -> DataFrame:
    return freshness.mirror_size_trend(Tables(spark, folder).refresh_log)


def daily_refresh_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return freshness.daily_refresh_counts(t.refresh_log, t.mirrors)


def identifier_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each extra table name of each statement, split into catalog, database and table."""
    st = Tables(spark, folder).statements.select("stmt_id", "extra_tables").dropDuplicates(["stmt_id"])
    return (
        st.select("stmt_id", F.posexplode("extra_tables").alias("pos", "raw_name"))
        .select("stmt_id", (F.col("pos") + 1).cast("int").alias("pos"), "raw_name",
                name_parts(F.col("raw_name")).alias("p"))
        .select("stmt_id", "pos", "raw_name", "p.catalog", "p.database", "p.table")
    )


def statement_tables(spark: SparkSession, folder: str) -> DataFrame:
    return reads.statement_tables(Tables(spark, folder).statements)


def mirror_match(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reads.mirror_match(t.statements, t.mirrors)


def refresh_plan(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reads.refresh_plan(t.statements, t.mirrors, t.refresh_log)


def workload_refresh_plan(spark: SparkSession, folder: str, start=None, end=None, now=DEFAULT_NOW) -> DataFrame:
    t = Tables(spark, folder)
    return reads.workload_refresh_plan(t.statements, t.mirrors, t.refresh_log, start, end, now)


def unregistered_references(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reads.unregistered_references(t.statements, t.mirrors, t.view_deps)


def mirror_usage(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reads.mirror_usage(t.statements, t.mirrors)


def unused_mirrors(spark: SparkSession, folder: str, start="2024-03-01 00:00:00", end="2024-04-01 00:00:00") -> DataFrame:
    t = Tables(spark, folder)
    return reads.unused_mirrors(t.statements, t.mirrors, t.view_deps, start, end)


def hot_mirrors_topk(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    t = Tables(spark, folder)
    return reads.hot_mirrors_topk(t.statements, t.mirrors, k)


def approx_mirror_readers(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reads.approx_mirror_readers(t.statements, t.mirrors)


def approx_daily_mirrors_read(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reads.approx_daily_mirrors_read(t.statements, t.mirrors)


def view_dependency_closure(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return views.view_dependency_closure(t.view_deps, t.mirrors)


def view_cycles(spark: SparkSession, folder: str) -> DataFrame:
    return views.view_cycles(Tables(spark, folder).view_deps)


def mirror_connection_join(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return registry.mirror_connection_join(t.mirrors, t.connections)


def config_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    return registry.fingerprints(Tables(spark, folder).connections)


def connection_url(spark: SparkSession, folder: str) -> DataFrame:
    return registry.connection_urls(Tables(spark, folder).connections)


def staging_account(spark: SparkSession, folder: str) -> DataFrame:
    return registry.staging_accounts(Tables(spark, folder).connections)


def duplicate_connections(spark: SparkSession, folder: str) -> DataFrame:
    return registry.duplicate_connections(Tables(spark, folder).connections)


def duplicate_mirrors(spark: SparkSession, folder: str) -> DataFrame:
    return registry.duplicate_mirrors(Tables(spark, folder).mirrors)


def lake_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return registry.lake_name_conflicts(Tables(spark, folder).mirrors)


def shared_table_ids(spark: SparkSession, folder: str) -> DataFrame:
    return registry.shared_table_ids(Tables(spark, folder).mirrors)


def connection_usage(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return registry.connection_usage(t.mirrors, t.connections, t.refresh_log)


def cutoff_load(spark: SparkSession, folder: str) -> DataFrame:
    return registry.cutoff_load(Tables(spark, folder).mirrors)


def registry_list(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).mirrors.select(*registry.MIRROR_COLUMNS)


def registry_lookup(spark: SparkSession, folder: str, ids: list[str] | None = None) -> DataFrame:
    """One row per looked-up id (default: all); a single id that is missing raises."""
    wanted = None if ids is None else spark.createDataFrame([(i,) for i in ids], "table_id string")
    found = registry.registry_lookup(Tables(spark, folder).mirrors, wanted)
    if ids is not None and len(ids) == 1 and found.isEmpty():
        raise KeyError(f"no mirror is registered under id {ids[0]!r}")
    return found


def refresh_history(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return registry.refresh_history(t.refresh_log, t.mirrors)


def run_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_outcomes(Tables(spark, folder).refresh_runs)


def mirror_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return runs.mirror_run_summary(Tables(spark, folder).refresh_runs)


def stale_served_statements(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return runs.stale_served_statements(t.refresh_runs, t.statements)


def refresh_concurrency(spark: SparkSession, folder: str) -> DataFrame:
    return runs.refresh_concurrency(Tables(spark, folder).refresh_runs)


def stuck_runs(spark: SparkSession, folder: str, now=DEFAULT_NOW, limit_minutes: int = 60) -> DataFrame:
    return runs.stuck_runs(Tables(spark, folder).refresh_runs, now, limit_minutes)


def approx_run_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return runs.approx_run_duration_quantiles(t.refresh_runs, t.mirrors)


def user_file_list(spark: SparkSession, folder: str, user: str = "svc_reporting", storage_name: str | None = None) -> DataFrame:
    """Files and folders of the storages that ``user`` may open; a named storage the user may not open is refused."""
    t = Tables(spark, folder)
    return files.user_file_list(t.file_inventory, t.storage_registrations, t.memberships, user, storage_name)


def grant_effective(spark: SparkSession, folder: str) -> DataFrame:
    return storage.grant_effective(Tables(spark, folder).storage_registrations)


def storage_resolve(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return storage.storage_resolve(t.storage_registrations, t.memberships)


def storage_list(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return storage.storage_list(t.storage_registrations, t.memberships)


def group_list_audit(spark: SparkSession, folder: str) -> DataFrame:
    return storage.group_list_audit(Tables(spark, folder).storage_registrations)


def storage_root_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return storage.storage_root_conflicts(Tables(spark, folder).storage_registrations)


def data_file_listing(spark: SparkSession, folder: str, storage_names=None, prefix: str = "",
                      recursive: bool = True) -> DataFrame:
    return storage.data_file_listing(Tables(spark, folder).file_inventory, storage_names, prefix, recursive)


def storage_inventory_summary(spark: SparkSession, folder: str) -> DataFrame:
    return storage.storage_inventory_summary(Tables(spark, folder).file_inventory)


def file_partition_values(spark: SparkSession, folder: str) -> DataFrame:
    return storage.file_partition_values(Tables(spark, folder).file_inventory)


# Jobs that write: each result is committed as a new version of a folder under the lake root
# (``mirrorlake.lake.root``) and returned as read back from the committed files.

def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out or f"{lake.lake_root(spark)}/{name}"


def storage_register(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Append the grants of registrations that the grants table lacks; returns those of all given registrations."""
    out = _out(spark, out, "registry/storage_grants")
    given = storage.grants(Tables(spark, folder).storage_registrations)
    known = lake.read_current(spark, out)
    if known is None:
        return lake.write_and_read(given, out)
    new = given.join(known, ["reg_seq", "group_name"], "left_anti").select(*storage.GRANT_COLUMNS)
    new.write.mode("append").parquet(list(lake.version_folders(spark, out).values())[-1])
    return lake.read_current(spark, out).join(given, ["reg_seq", "group_name"], "left_semi").select(*storage.GRANT_COLUMNS)


def schedule_validation(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Quarantine mirrors rows whose cutoff would be refused at registration."""
    bad = freshness.schedule_violations(Tables(spark, folder).mirrors)
    return lake.write_and_read(bad, _out(spark, out, "quarantine/schedules"))


def stamp_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Quarantine refresh log rows whose stamp is present but not a valid stamp."""
    bad = freshness.invalid_stamp_rows(Tables(spark, folder).refresh_log)
    return lake.write_and_read(bad, _out(spark, out, "quarantine/stamps"))


def log_checkpoint(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Condense the refresh log per id and commit it as a checkpoint later runs advance from."""
    state = lake.write_and_read(freshness.log_checkpoint(Tables(spark, folder).refresh_log),
                                _out(spark, out, "log_checkpoint"))
    return state.select(*freshness.CHECKPOINT_COLUMNS)


def session_recover(spark: SparkSession, folder: str) -> DataFrame:
    """Serve every lake name from the refresh log alone; returns the snapshot of each registered mirror id.

    Names whose snapshot folder cannot be found are left out.
    """
    from mirrorlake.plans.engine import Lake

    t = Tables(spark, folder)
    return Lake(spark).recover(t.mirrors, t.refresh_log)


def registry_compact(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Commit the mirror registry without exact repeats as a new registry version."""
    rows = registry.distinct_mirror_rows(Tables(spark, folder).mirrors)
    return lake.write_and_read(rows, _out(spark, out, "registry/mirrors"))


def registry_delete(spark: SparkSession, folder: str, ids: DataFrame | None = None,
                    out: str | None = None) -> DataFrame:
    """Delete mirrors by id (default: ids of rows whose connection is missing); commit the rest."""
    t = Tables(spark, folder)
    mirrors = t.mirrors
    if ids is None:
        ids = registry.orphan_ids(mirrors, t.connections)
    return lake.write_and_read(registry.surviving_rows(mirrors, ids), _out(spark, out, "registry/mirrors"))


def workload_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Every refresh a time-ordered replay of the whole query log would cause."""
    from mirrorlake.operators.replay import workload_replay as replay

    t = Tables(spark, folder)
    return replay(t.statements, t.mirrors, t.refresh_log)


# Streaming jobs: the log tables of ``folder`` read as streams; each call processes what is
# present, resuming from the progress a previous call saved, and returns the current result.

def _table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def latest_refresh_stream(spark: SparkSession, folder: str) -> DataFrame:
    from mirrorlake.streaming import jobs as streams

    return streams.latest_refresh_stream(spark, _table_path(folder, "refresh_log"))


def staleness_stream(spark: SparkSession, folder: str, now=DEFAULT_NOW) -> DataFrame:
    from mirrorlake.streaming import jobs as streams

    return streams.staleness_stream(spark, Tables(spark, folder).mirrors, _table_path(folder, "refresh_log"), now)


def run_status_stream(spark: SparkSession, folder: str) -> DataFrame:
    from mirrorlake.streaming import jobs as streams

    return streams.run_status_stream(spark, _table_path(folder, "refresh_runs"))


def file_arrivals_stream(spark: SparkSession, folder: str) -> DataFrame:
    from mirrorlake.streaming import jobs as streams

    return streams.file_arrivals_stream(spark, _table_path(folder, "file_inventory"))


def statement_reads_stream(spark: SparkSession, folder: str) -> DataFrame:
    from mirrorlake.streaming import jobs as streams

    return streams.statement_reads_stream(spark, Tables(spark, folder).mirrors, _table_path(folder, "statements"))


def refresh_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out quality of a model of refresh run durations (see ``operators.duration_model``)."""
    from mirrorlake.operators.duration_model import duration_model

    t = Tables(spark, folder)
    return duration_model(t.refresh_runs, t.refresh_log, t.mirrors)


def file_list(spark: SparkSession, folder: str, directory: str = "") -> DataFrame:
    """The entries of ``directory`` (default: each storage's root) in every listed storage."""
    return storage.directory_listing(Tables(spark, folder).file_inventory, directory)


def prewarm_forecast(spark: SparkSession, folder: str, first="2024-03-18", last="2024-03-31") -> DataFrame:
    """Reads expected of each lake table on each day, from the days before."""
    t = Tables(spark, folder)
    return planning.read_forecast(t.statements, t.mirrors, first, last)


def connection_retirement_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Tables, views, statements and users that rely on each connection."""
    t = Tables(spark, folder)
    return planning.connection_impact(t.connections, t.mirrors, t.view_deps, t.statements)


def refresh_error_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Failed refresh runs by kind of error."""
    return runs.error_groups(Tables(spark, folder).refresh_runs)


def jdbc_partitioned_copy_balance(spark: SparkSession, folder: str) -> DataFrame:
    """How evenly the range reads of each copy were spread."""
    return planning.partition_balance(Tables(spark, folder).copy_partitions)


def view_restore_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Stages in which the lake views can be re-created."""
    t = Tables(spark, folder)
    return views.restore_plan(t.view_deps, t.mirrors)
