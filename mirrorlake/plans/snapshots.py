"""What successive full snapshots of a mirrored table tell: its history, and how far a copy is from its source.

Rows are compared by all their columns, as grouping compares them: NULL equals NULL, NaN equals NaN, and
text exactly.  No key is needed, and equal rows are counted.  Grouping pre-aggregates before its shuffle,
so a row that repeats millions of times never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorlake.functions.schedule import now_literal
from mirrorlake.functions.stamps import parse_stamp
from mirrorlake.plans.engine import Lake, MirrorError, as_time, side_by_side
from mirrorlake.plans.lineage import cut
from mirrorlake.sources import lake

def add_snapshot(spark: SparkSession, folder: str, snapshot: DataFrame, at, version: int) -> None:
    """Bring the history in ``folder`` up to date with a full ``snapshot`` taken at ``at``.

    Only the rows in force are compared with it.  Rows that left or changed go to ``{folder}/past``, each
    in the version that closed it, and are never written again; rows in force are written anew to
    ``{folder}/present``, which commits the version.  One that is there already changes nothing, so a
    repeated run is harmless.
    """
    if version in lake.list_versions(spark, f"{folder}/present"):
        return
    at = now_literal(as_time(at))
    columns = snapshot.columns
    new = snapshot.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_copies")).withColumn("since", F.lit(None).cast("timestamp_ntz"))
    both, old = new.withColumn("now", F.lit(True)), lake.read_current(spark, f"{folder}/present")
    if old is not None:
        old = old.drop("valid_to").withColumnRenamed("valid_from", "since")
        columns = columns + [c for c in old.columns if c not in (*columns, "since", "n_copies")]
        both = both.unionByName(old.withColumn("now", F.lit(False)), allowMissingColumns=True)
    periods = cut(both.groupBy(*columns, "n_copies").agg(F.max("since").alias("since"), F.max("now").alias("now")))
    periods = periods.select(*columns, "n_copies", F.coalesce("since", at).alias("valid_from"), F.when(~F.col("now"), at).alias("valid_to"))
    lake.write_version_at(periods.where("valid_to IS NOT NULL"), f"{folder}/past", version)
    lake.write_version_at(periods.where("valid_to IS NULL"), f"{folder}/present", version)


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct row and longest run of snapshots that hold it equally often (``n_copies``).

    ``valid_from`` is the run's first snapshot, ``valid_to`` the first one after it, NULL while in force.
    """
    present = lake.read_current(spark, f"{folder}/present")
    if present is None:
        raise MirrorError(f"there is no history in {folder}")
    done = lake.current_version(spark, f"{folder}/present")
    past = [path for version, path in lake.version_folders(spark, f"{folder}/past").items() if version <= done]
    return spark.read.option("mergeSchema", "true").parquet(*past).unionByName(present, allowMissingColumns=True)


def mirror_history(owner: Lake, key: str | dict) -> DataFrame:
    """The history of a mirror, first brought up to date with the refreshes it lacks."""
    m = owner.mirror(key)
    folder = f"{owner.snapshot_folder(m)}/history"
    done = lake.current_version(owner.spark, f"{folder}/present") or 0
    stamp = parse_stamp(F.col("stamp"))
    new = owner.snapshots([m]).where(F.col("path").isNotNull() & stamp.isNotNull() & (F.col("version") > done))
    for r in new.select("version", "path", stamp.alias("at")).distinct().orderBy("version").collect():
        add_snapshot(owner.spark, folder, owner.spark.read.parquet(r["path"]), r["at"], r["version"])
    return read_history(owner.spark, folder)


def difference(source: DataFrame, copy: DataFrame) -> DataFrame:
    """One row: rows of both, rows the copy lacks (``n_missing``), rows the source lacks (``n_extra``).

    A row held three times by one side and once by the other is lacking twice.  When names or types of
    columns differ, no row is equal.
    """
    if sorted(source.dtypes) != sorted(copy.dtypes):
        n_source, n_copy = (df.agg(F.count(F.lit(1)).alias(name)) for df, name in ((source, "n_source"), (copy, "n_copy")))
        return n_source.join(n_copy).select("n_source", "n_copy", F.col("n_source").alias("n_missing"), F.col("n_copy").alias("n_extra"))
    columns = source.columns
    sides = source.select(*columns, F.lit(1).alias("_s"), F.lit(0).alias("_c")).union(copy.select(*columns, F.lit(0).alias("_s"), F.lit(1).alias("_c")))
    held = sides.groupBy(*columns).agg(F.sum("_s").alias("_s"), F.sum("_c").alias("_c"))
    total = lambda c, name: F.coalesce(F.sum(c), F.lit(0)).alias(name)
    return held.agg(total("_s", "n_source"), total("_c", "n_copy"), total(F.greatest(F.col("_s") - F.col("_c"), F.lit(0)), "n_missing"),
                    total(F.greatest(F.col("_c") - F.col("_s"), F.lit(0)), "n_extra"))


def verify_copies(owner: Lake) -> DataFrame:
    """Every served copy against its source as it is now; nothing is refreshed.

    Mirrors without a copy are left out.  A source that does not answer raises.
    """
    mirrors = owner._by_name(owner.mirrors)

    def compared(pair) -> tuple | None:
        m, state = pair
        if state["path"] is None:
            return None
        found = difference(owner.source_rows(m), owner.spark.read.parquet(state["path"])).first()
        return m["lake_db"], m["lake_table"], *found

    rows = side_by_side(compared, zip(mirrors, owner.states(mirrors)))
    return owner.spark.createDataFrame([r for r in rows if r], (
        "lake_db string, lake_table string, n_source long, n_copy long, n_missing long, n_extra long"))
