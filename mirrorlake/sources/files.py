"""Files of a named storage read as tables, for a user the storage is granted to.

A storage name resolves to a root through the grants in force (``storage_resolve``): the
user's lowest group name that opens it.  A storage the user has no grant for is refused.
Spark's file sources then read the files under ``root/path`` in parallel, discover
``key=value`` folders as partition columns and skip names starting with ``_`` or ``.``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorlake.operators.storage import storage_resolve

# Read options per format: CSV keeps a header and quoted fields that span lines.
FORMAT_OPTIONS = {
    "csv": {"header": "true", "multiLine": "true", "escape": '"', "quote": '"',
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"},
    "json": {"multiLine": "false"},
}
# When reading, a field without text is NULL and a quoted one is the empty string: the mark for NULL
# must then be something that no text holds.
READ_OPTIONS = {"csv": FORMAT_OPTIONS["csv"] | {"nullValue": "\0"}, "json": FORMAT_OPTIONS["json"]}


class StorageRefused(PermissionError):
    """The user holds no grant that opens the storage."""


def resolve_root(storage_registrations: DataFrame, memberships: DataFrame, user: str, storage_name: str) -> str:
    """The root a user's grant opens for ``storage_name``; raises :class:`StorageRefused`."""
    rows = (storage_resolve(storage_registrations, memberships.filter(F.col("user_name") == user))
            .filter(F.col("storage_name") == storage_name).select("root_uri").limit(1).collect())
    if not rows:
        raise StorageRefused(f"user {user!r} has no grant for storage {storage_name!r}")
    return rows[0]["root_uri"]


def user_file_list(file_inventory: DataFrame, storage_registrations: DataFrame, memberships: DataFrame, user: str,
                   storage_name: str | None = None) -> DataFrame:
    """The latest listing of every path in the storages that ``user`` may open, with its ``url``.

    Folders, hidden and empty files are listed too.  Of rows with the same latest time a file goes
    before a folder, then the larger size.  Naming a storage without a grant raises
    :class:`StorageRefused`; otherwise such storages are left out.
    """
    allowed = storage_resolve(storage_registrations, memberships.where(F.col("user_name") == user)).select("storage_name", "root_uri")
    if storage_name is not None:
        allowed = allowed.where(F.col("storage_name") == storage_name)
        if allowed.isEmpty():
            raise StorageRefused(f"user {user!r} has no grant for storage {storage_name!r}")
    latest = F.max(F.struct("modified_at", (~F.col("is_dir")).alias("is_file"), F.coalesce("size_bytes", F.lit(-1)).alias("size"), "size_bytes"))
    root = F.when(F.col("root_uri").endswith("/"), F.col("root_uri")).otherwise(F.concat("root_uri", F.lit("/")))
    return (file_inventory.join(allowed, "storage_name", "left_semi").groupBy("storage_name", "path").agg(latest.alias("r"))
            .join(allowed, "storage_name")
            .select("storage_name", "path", "r.size_bytes", "r.modified_at", (~F.col("r.is_file")).alias("is_dir"), F.concat(root, "path").alias("url")))


def scan(spark: SparkSession, root: str, path: str, fmt: str, schema=None, options: dict | None = None) -> DataFrame:
    """Every file of format ``fmt`` under ``root/path`` as one DataFrame."""
    reader = spark.read.format(fmt).options(**READ_OPTIONS.get(fmt, {})).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{root.rstrip('/')}/{path.lstrip('/')}")


def write(df: DataFrame, root: str, path: str, fmt: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as files of ``fmt`` under ``root/path``, partitioned into key=value folders."""
    target = f"{root.rstrip('/')}/{path.lstrip('/')}"
    writer = df.write.format(fmt).options(**FORMAT_OPTIONS.get(fmt, {})).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    return target
