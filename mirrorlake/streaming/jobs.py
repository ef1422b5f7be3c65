"""Streaming jobs: the refresh log, query log, run polls and storage listings read as streams.

Each job reads its table with the file stream source, keeps per-key state in Spark's state store
and folds every micro-batch into a versioned result folder (version = batch id + 1, so a batch
run again after a failure changes nothing).  The checkpoint saves the stream's progress and
state, so a stopped job resumes where it stopped without reading rows twice.  Each call
processes everything present and stops (``availableNow``); scheduling calls, or swapping the
trigger for a processing-time one, keeps the result current.

On a cluster, set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider so
that large state (statement reads) lives on local disk rather than executor memory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorlake import schemas
from mirrorlake.functions.identifiers import name_parts
from mirrorlake.functions.schedule import DEFAULT_NOW
from mirrorlake.functions.sqlnames import read_names
from mirrorlake.operators import freshness, runs
from mirrorlake.operators.reads import mirror_keys
from mirrorlake.operators.storage import is_data_file
from mirrorlake.sources import lake
from mirrorlake.streaming.upsert import (
    add_counts_batch, job_folders, read_stream, run_until_caught_up, upsert_batch,
)

# Part of every default result and checkpoint folder: a new layout of state starts afresh.
STATE_LAYOUT = "s2"


def _folders(spark, name, source, out, checkpoint):
    return job_folders(spark, f"{name}-{STATE_LAYOUT}", source, out, checkpoint)


def _result(spark: SparkSession, out: str, schema) -> DataFrame:
    current = lake.read_current(spark, out, schema)
    return current if current is not None else spark.createDataFrame([], schema)


def latest_stamps(log_stream: DataFrame) -> DataFrame:
    """Streaming state per table_id: the highest stamped version and its stamp."""
    best = F.max(F.struct("version", "stamp")).alias("best")
    return (log_stream.filter(F.col("stamp").isNotNull()).groupBy("table_id").agg(best)
            .select("table_id", F.col("best.version").alias("version"), F.col("best.stamp").alias("stamp")))


def latest_refresh_stream(spark: SparkSession, log_path: str, out: str | None = None,
                          checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    """Keep ``latest_refresh`` current as the refresh log grows; upserted by table_id."""
    out, checkpoint = _folders(spark, "latest_refresh", log_path, out, checkpoint)
    stream = latest_stamps(read_stream(spark, log_path, schemas.REFRESH_LOG, max_files))
    run_until_caught_up(stream, lambda b, i: upsert_batch(b, i, out, ["table_id"]), checkpoint)
    return _result(spark, out, "table_id string, version long, stamp string")


def staleness_stream(spark: SparkSession, mirrors: DataFrame, log_path: str, now=DEFAULT_NOW,
                     out: str | None = None, checkpoint: str | None = None,
                     max_files: int | None = None) -> DataFrame:
    """Every registered mirror's staleness at ``now``, while the refresh log grows.

    Only the latest stamps are kept by the stream.  They are judged when read, so each call may ask
    for another time and sees mirrors registered since.
    """
    latest = latest_refresh_stream(spark, log_path, *_folders(spark, "staleness", log_path, out, checkpoint), max_files)
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.REFRESH_LOG if f.name not in latest.columns]
    return freshness.staleness(mirrors, latest.select("*", *missing), now)


def run_status_stream(spark: SparkSession, runs_path: str, out: str | None = None,
                      checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    """Keep ``run_outcomes`` current as polls arrive; a poll older than one seen changes nothing."""
    out, checkpoint = _folders(spark, "run_status", runs_path, out, checkpoint)
    fields = ["table_id", "stmt_id", "submitted_at", "life_cycle_state", "result_state",
              "started_at", "ended_at", "state_message"]
    polls = read_stream(spark, runs_path, schemas.REFRESH_RUNS, max_files)
    stream = (
        polls.groupBy("run_id")
        .agg(F.max(F.struct("polled_at", *fields)).alias("last"),
             F.size(F.collect_set("polled_at")).cast("long").alias("n_polls"))
        .select("run_id", *[F.col(f"last.{f}").alias(f) for f in fields], "n_polls",
                runs.whole_seconds(F.col("last.started_at"), F.col("last.ended_at")).alias("duration_seconds"))
    )
    run_until_caught_up(stream, lambda b, i: upsert_batch(b, i, out, ["run_id"]), checkpoint)
    return _result(spark, out, stream.schema)


def file_arrivals_stream(spark: SparkSession, inventory_path: str, out: str | None = None,
                         checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    """One row per data file (storage, path, modified_at) however often listed, larger size kept."""
    out, checkpoint = _folders(spark, "file_arrivals", inventory_path, out, checkpoint)
    listing = read_stream(spark, inventory_path, schemas.FILE_INVENTORY, max_files)
    stream = (
        listing.filter(is_data_file(F.col("path"), F.col("size_bytes"), F.col("is_dir")))
        .groupBy("storage_name", "path", "modified_at").agg(F.max("size_bytes").alias("size_bytes"))
    )
    run_until_caught_up(stream, lambda b, i: upsert_batch(b, i, out, ["storage_name", "path", "modified_at"]),
                        checkpoint)
    return _result(spark, out, stream.schema)


def statement_reads_stream(spark: SparkSession, mirrors: DataFrame, statements_path: str,
                           out: str | None = None, checkpoint: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Per (day, table_id), distinct statements reading the mirror that day, as the log grows.

    Each (day, table_id, stmt_id) is kept once in the state store (retries and repeated names
    count once, late statements land on their own day); each micro-batch adds its new triples'
    counts to the result.
    """
    out, checkpoint = _folders(spark, "statement_reads", statements_path, out, checkpoint)
    st = read_stream(spark, statements_path, schemas.STATEMENTS, max_files)
    from_text = st.select("stmt_id", "submitted_at", F.explode(read_names(F.col("sql_text"))).alias("raw"))
    extra = st.select("stmt_id", "submitted_at", F.explode("extra_tables").alias("raw"))
    names = (from_text.unionByName(extra)
             .select("stmt_id", F.col("submitted_at").cast("date").alias("day"), name_parts(F.col("raw")).alias("p"))
             .select("stmt_id", "day", F.col("p.database").alias("database"), F.col("p.table").alias("table")))
    triples = (names.join(mirror_keys(mirrors), ["database", "table"])
               .select("day", "table_id", "stmt_id").dropDuplicates(["day", "table_id", "stmt_id"]))
    run_until_caught_up(
        triples, lambda b, i: add_counts_batch(b, i, out, ["day", "table_id"], "n_statements"),
        checkpoint, mode="append")
    return _result(spark, out, "day date, table_id string, n_statements long")
