"""Streaming sources over growing tables and upserts of streaming results into lake tables.

A streaming job keeps its aggregate in Spark's state store and emits, per micro-batch, the new
value of every key that changed (output mode ``update``).  :func:`upsert_batch` folds those rows
into a versioned lake table (:mod:`mirrorlake.sources.lake`): rows of other keys are kept, rows of
changed keys are replaced, and the result is committed as version batch id + 1.  A micro-batch
that is run again after a failure finds its version committed and changes nothing, and the
checkpoint lets a stopped job resume without reading rows twice.
"""

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorlake.plans.lineage import checkpoint_root
from mirrorlake.sources import lake


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a one-file glob."""
    fs, at, _ = lake._fs(spark, path)
    if fs.exists(at) and fs.getFileStatus(at).isFile():
        head, name = os.path.split(path)
        return f"{head}/[{name[0]}]{name[1:]}"
    return path


def read_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(stream_path(spark, path))


def job_folders(spark: SparkSession, name: str, source_folder: str, out: str | None = None,
                checkpoint: str | None = None) -> tuple[str, str]:
    """Result and checkpoint folders of a streaming job, distinct per source folder.

    Defaults are stable across runs so that a restarted job resumes from its checkpoint.
    """
    tag = hashlib.md5(source_folder.encode()).hexdigest()[:12]
    out = out or f"{lake.lake_root(spark)}/streams/{name}/{tag}"
    checkpoint = checkpoint or f"{checkpoint_root(spark)}/streams/{name}/{tag}"
    return out, checkpoint


def upsert_batch(batch: DataFrame, batch_id: int, folder: str, keys: list[str]) -> None:
    """Replace the rows of ``folder`` whose keys occur in ``batch``; commit as version batch_id+1.

    The base is the latest version below this batch's own, so running a batch again after a
    failure rebuilds the same version instead of applying it twice.
    """
    spark = batch.sparkSession
    version = batch_id + 1
    if version in lake.list_versions(spark, folder):
        return
    current = lake.read_current(spark, folder, batch.schema, below=version)
    merged = batch if current is None else (
        current.join(batch.select(*keys), keys, "left_anti").unionByName(batch))
    lake.write_version_at(merged, folder, version)


def add_counts_batch(batch: DataFrame, batch_id: int, folder: str, keys: list[str], count: str) -> None:
    """Add ``batch``'s counts to those of ``folder`` per key; commit as version batch_id+1."""
    spark = batch.sparkSession
    version = batch_id + 1
    if version in lake.list_versions(spark, folder):
        return
    delta = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias(count))
    current = lake.read_current(spark, folder, delta.schema, below=version)
    merged = delta if current is None else (
        current.unionByName(delta).groupBy(*keys).agg(F.sum(count).cast("long").alias(count)))
    lake.write_version_at(merged, folder, version)


def run_until_caught_up(stream: DataFrame, on_batch, checkpoint: str, mode: str = "update") -> None:
    """Process everything available now through ``on_batch(df, batch_id)``, then stop."""
    query = (
        stream.writeStream.outputMode(mode).foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
