"""Versioned Parquet folders: the lake's registries, snapshots and side tables.

A versioned folder holds numbered sub-folders ``v=000001``, ``v=000002``, ...  A writer puts the
whole new content into the next number; Spark's committer drops ``_SUCCESS`` there only when the
job succeeded, and readers take the highest number that has it.  So a new version is seen all at
once, a failed write is never seen, and the previous version stays readable (DataFrames built on
it keep working) until somebody removes it.  One writer per folder at a time is assumed.

Nothing is overwritten: when a failed attempt left a folder behind, the same version is written beside it
as ``v=000002-1``.
"""

from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession

from mirrorlake.plans.lineage import checkpoint_root

LAKE_ROOT_CONF = "mirrorlake.lake.root"
_PREFIX = "v="


def lake_root(spark: SparkSession) -> str:
    """The lake's root folder: ``mirrorlake.lake.root``, else a folder under the checkpoint dir."""
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if not root:
        root = f"{checkpoint_root(spark)}/mirrorlake-lake"
        spark.conf.set(LAKE_ROOT_CONF, root)
    return root.rstrip("/")


def _fs(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def version_folders(spark: SparkSession, folder: str, committed: bool = True) -> dict[int, str]:
    """The folder of each version in ``folder`` (only committed ones by default), ascending."""
    fs, path, jvm = _fs(spark, folder)
    if not fs.exists(path):
        return {}
    out = {}
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        number = name[len(_PREFIX):].partition("-")[0]
        if status.isDirectory() and name.startswith(_PREFIX) and number.isdigit():
            if committed and not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                continue
            out[int(number)] = f"{folder.rstrip('/')}/{name}"
    return dict(sorted(out.items()))


def list_versions(spark: SparkSession, folder: str, committed: bool = True) -> list[int]:
    """Version numbers present in ``folder`` (only committed ones by default), ascending."""
    return list(version_folders(spark, folder, committed))


def is_reachable(spark: SparkSession, path: str) -> bool:
    """Whether the store that ``path`` lies in is known to this session and answers."""
    try:
        fs, at, _ = _fs(spark, path)
        fs.exists(at)
        return True
    except Exception:
        return False


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder that a Spark job finished writing."""
    fs, at, _ = _fs(spark, f"{path}/_SUCCESS")
    return fs.exists(at)


def version_path(folder: str, version: int) -> str:
    return f"{folder.rstrip('/')}/{_PREFIX}{version:06d}"


def current_version(spark: SparkSession, folder: str) -> int | None:
    versions = list_versions(spark, folder)
    return versions[-1] if versions else None


def write_version(df: DataFrame, folder: str) -> str:
    """Write ``df`` as the next version of ``folder`` and return its path.

    The number is one above any version folder present, committed or not, so a failed attempt
    is never overwritten or mistaken for a committed one.
    """
    spark = df.sparkSession
    taken = list_versions(spark, folder, committed=False)
    path = version_path(folder, (taken[-1] if taken else 0) + 1)
    df.write.mode("errorifexists").parquet(path)
    return path


def write_version_at(df: DataFrame, folder: str, version: int, **options) -> bool:
    """Write ``df`` as version ``version`` unless that version is already committed.

    Used where the number tells what the version holds, such as a micro-batch: one that is run again
    after a failure finds its version committed and leaves it as it is.  Returns whether it wrote.
    """
    spark = df.sparkSession
    if version in list_versions(spark, folder):
        return False
    df.write.mode("errorifexists").parquet(_free_path(spark, folder, version), **options)
    return True


def _free_path(spark: SparkSession, folder: str, version: int) -> str:
    fs, _, jvm = _fs(spark, folder)
    first = version_path(folder, version)
    names = chain([first], (f"{first}-{k}" for k in count(1)))
    return next(n for n in names if not fs.exists(jvm.org.apache.hadoop.fs.Path(n)))


def copy_version(spark: SparkSession, path: str, folder: str, version: int) -> str:
    """Copy the files of the committed version at ``path`` as version ``version`` of ``folder``; returns its path."""
    new = _free_path(spark, folder, version)
    (fs, at, jvm), (new_fs, new_at, _) = _fs(spark, path), _fs(spark, new)
    files = sorted((status.getPath() for status in fs.listStatus(at)), key=lambda p: p.getName() == "_SUCCESS")
    new_fs.mkdirs(new_at)
    for file in files:  # the one that commits the version comes last
        jvm.org.apache.hadoop.fs.FileUtil.copy(fs, file, new_fs, jvm.org.apache.hadoop.fs.Path(new_at, file.getName()), False,
                                               spark.sparkContext._jsc.hadoopConfiguration())
    return new


def read_current(spark: SparkSession, folder: str, schema=None, below: int | None = None) -> DataFrame | None:
    """The highest committed version of ``folder`` (below ``below`` if given), or None."""
    paths = [path for v, path in version_folders(spark, folder).items() if below is None or v < below]
    if not paths:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(paths[-1])


def write_and_read(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as a new version and return a DataFrame over what was written.

    Reading back cuts the lineage: later steps read the committed files, not the plan that made
    them, so a lost executor costs a re-read instead of a recomputation.
    """
    path = write_version(df, folder)
    return df.sparkSession.read.schema(df.schema).parquet(path)
