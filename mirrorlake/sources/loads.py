"""Files delivered to a storage, loaded into a lake table once each.

A load lists the files below a folder, leaves out those loaded before, and reads the rest with the table's
own schema.  Everything it makes carries one version number under the table's folder::

    {table}/files/v=NNNNNN        the ledger: files of this load
    {table}/quarantine/v=NNNNNN   rows that could not be read, with their text and file
    {table}/rows/v=NNNNNN         rows for the table; this write commits the load

A load that fails before its last write counts for nothing, and the next one takes its files again.  A
file is known by its path, so a delivered file should never be changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mirrorlake.sources import lake
from mirrorlake.sources.files import READ_OPTIONS

UNREADABLE = "_unreadable_text"
FILE = "_delivered_file"
#: Paths handed to one read; more are read in further parts of the same load.
FILES_AT_ONCE = 10_000


def _committed(spark: SparkSession, table: str, kind: str) -> list[str]:
    done = lake.list_versions(spark, f"{table}/rows")
    return [path for version, path in lake.version_folders(spark, f"{table}/{kind}").items() if version in done]


def loaded_files(spark: SparkSession, table: str) -> DataFrame:
    """The ``path`` of every file loaded so far."""
    paths = _committed(spark, table, "files")
    return spark.read.schema("path string").parquet(*paths) if paths else spark.createDataFrame([], "path string")


def loaded_rows(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The rows of the table."""
    paths = _committed(spark, table, "rows")
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def quarantined_rows(spark: SparkSession, table: str) -> DataFrame:
    """Rows that could not be read: their text and file, and the columns that could."""
    paths = _committed(spark, table, "quarantine")
    return spark.read.parquet(*paths) if paths else spark.createDataFrame([], f"{UNREADABLE} string, {FILE} string")


def load_new_files(spark: SparkSession, folder: str, fmt: str, schema: T.StructType, table: str, options: dict | None = None) -> int:
    """Load the files of ``folder``, however deep, that ``table`` lacks; returns how many there were.

    ``fmt`` is csv or json.  Hidden, underscore and empty files are skipped.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).where("length > 0").select("path")
    paths = [r["path"] for r in listed.join(loaded_files(spark, table), "path", "left_anti").toLocalIterator()]
    if not paths:
        return 0
    version = 1 + max([0, *(v for kind in ("files", "quarantine", "rows") for v in lake.list_versions(spark, f"{table}/{kind}", committed=False))])
    reader = spark.read.format(fmt).options(**READ_OPTIONS.get(fmt, {})).options(**(options or {})).options(
        mode="PERMISSIVE", columnNameOfCorruptRecord=UNREADABLE).schema(T.StructType([*schema.fields, T.StructField(UNREADABLE, T.StringType())]))
    parts = [reader.load(paths[k:k + FILES_AT_ONCE]).withColumn(FILE, F.col("_metadata.file_path")) for k in range(0, len(paths), FILES_AT_ONCE)]
    rows = parts[0]
    for more in parts[1:]:
        rows = rows.union(more)
    lake.write_version_at(spark.createDataFrame([(p,) for p in paths], "path string"), f"{table}/files", version)
    # Only columns that are asked for are parsed and can be unreadable, so both results take all.
    lake.write_version_at(rows.where(F.col(UNREADABLE).isNotNull()), f"{table}/quarantine", version)
    lake.write_version_at(rows.where(F.col(UNREADABLE).isNull()).select(*schema.fieldNames()), f"{table}/rows", version)
    return len(paths)
