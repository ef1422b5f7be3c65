"""Read-through mirroring: registries, snapshot refreshes and SQL that refreshes what it reads.

A :class:`Lake` lives under one root folder::

    {root}/registry/{name}/v=NNNNNN    versions of the registries: connections, mirrors, refresh_log
    {root}/snapshots/{id}/{db}.{table}/v=NNNNNN   one folder per copy of a source table
    {root}/catalog/{db}                locations of the lake databases

New registry rows are appended to the latest version; a deletion writes the rows that stay as the next
one.  A refresh reads the whole source table, writes it into a new snapshot folder, appends one
refresh_log row (the commit: version, stamp, path, row count) and then points the lake name
``lake_db.lake_table`` of the session catalog at the new folder.  A served snapshot is never
overwritten, so readers that opened it keep working and a failed copy leaves it served.

Lake tables carry this root as a property.  A table without it belongs to somebody else: its name is
refused at registration, and never refreshed, repointed or dropped.

The copy itself is an ordinary distributed Spark job (a partitioned JDBC read when the mirror's
``read_options`` name a partition column, then a Parquet write).  What to refresh is decided for all
wanted mirrors in one plan over the refresh log; only their few rows reach the driver.

Several mirrors may carry one id.  Each lake name has its own snapshots, and one without any counts
as never refreshed.  Methods take an id or a registry row.
"""

from __future__ import annotations

import threading
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import reduce
from itertools import batched
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mirrorlake import schemas
from mirrorlake.functions.config import config_fingerprint
from mirrorlake.functions.schedule import now_literal, previous_cutoff, schedule_ok
from mirrorlake.functions.stamps import parse_stamp
from mirrorlake.operators import freshness, reads, registry
from mirrorlake.plans.lineage import cut
from mirrorlake.plans.statements import Relation, relations
from mirrorlake.sources import lake

REGISTRIES = {"connections": schemas.CONNECTIONS, "mirrors": schemas.MIRRORS,
              "refresh_log": schemas.REFRESH_LOG}
DEFAULT_CONCURRENCY = 3
# Calls to sources and to the catalog that run at once.
CALLS_AT_ONCE = 8
# Table property that names the lake a table belongs to.
OWNER = "mirrorlake.root"

OUTCOME_SCHEMA = T.StructType([
    T.StructField("table_id", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("version", T.LongType()), T.StructField("n_rows", T.LongType()),
    T.StructField("stamp", T.StringType()), T.StructField("error", T.StringType()),
])


class MirrorError(RuntimeError):
    """A mirror could not be refreshed, registered or served."""


class DuplicateError(MirrorError):
    """What should be registered already is."""


def as_time(now) -> datetime:
    """A naive UTC datetime from text, a datetime, or None (the current time)."""
    if now is None:
        return datetime.now(timezone.utc).replace(tzinfo=None)
    if isinstance(now, datetime):
        return now.astimezone(timezone.utc).replace(tzinfo=None) if now.tzinfo else now
    return datetime.fromisoformat(str(now))


def stamp_text(t: datetime) -> str:
    return t.strftime("%Y-%m-%d %H:%M:%S")


def first_line(exc: Exception) -> str:
    return (str(exc).strip().splitlines() or [type(exc).__name__])[0] or type(exc).__name__


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def each_side_by_side(function: Callable, items: Iterable, at_once: int = CALLS_AT_ONCE) -> Iterator:
    """``function`` of every item in their order, in threads: each starts its own Spark jobs or catalog calls.

    Items are taken as threads get free, so that only a few of a long table are held at a time.
    """
    with ThreadPoolExecutor(max_workers=max(1, at_once)) as pool:
        begun = deque()
        for item in items:
            begun.append(pool.submit(function, item))
            if len(begun) >= 16 * max(1, at_once):
                yield begun.popleft().result()
        while begun:
            yield begun.popleft().result()


def side_by_side(function: Callable, items: Iterable, at_once: int = CALLS_AT_ONCE) -> list:
    """The results of :func:`each_side_by_side` as a list."""
    return list(each_side_by_side(function, items, at_once))


class Lake:
    """The registries, snapshots and lake names under ``root``.

    ``source_for(connection_row)`` returns the source of a registered connection: an object with
    ``read(source_table, read_options) -> DataFrame`` and ``probe()``; by default
    :class:`mirrorlake.sources.jdbc.JdbcSource` with ``secrets`` as its password lookup.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, source_for=None, secrets=None,
                 registry_db: str = "mirrorlake"):
        self.spark = spark
        self.root = (root or lake.lake_root(spark)).rstrip("/")
        self.registry_db = registry_db
        if source_for is None:
            from mirrorlake.sources.jdbc import JdbcSource

            def source_for(conn):
                return JdbcSource(spark, conn, secrets)
        self.source_for = source_for
        self._lock = threading.RLock()
        self._copying = defaultdict(threading.Lock)  # by lake name
        self._serving = defaultdict(threading.Lock)

    # -- registries -------------------------------------------------------------------------

    def registry_path(self, name: str) -> str:
        return f"{self.root}/registry/{name}"

    def registry(self, name: str) -> DataFrame:
        found = lake.read_current(self.spark, self.registry_path(name), REGISTRIES[name])
        if found is None:
            raise MirrorError(f"there is no {name} registry under {self.root}; call setup() first")
        return found

    @property
    def connections(self) -> DataFrame:
        return self.registry("connections")

    @property
    def mirrors(self) -> DataFrame:
        return self.registry("mirrors")

    @property
    def refresh_log(self) -> DataFrame:
        return self.registry("refresh_log")

    def setup(self, existing: dict[str, DataFrame] | None = None) -> DataFrame:
        """Create each missing registry with its fixed schema; keep every row of existing ones.

        ``existing`` optionally seeds a missing registry with the rows of a given table.
        Returns (registry, n_rows, n_columns) after setup.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(self.registry_db)} "
                       f"LOCATION {_text(f'{self.root}/catalog/{self.registry_db}')}")
        for name, schema in REGISTRIES.items():
            with self._lock:
                if lake.current_version(self.spark, self.registry_path(name)) is None:
                    seed = (existing or {}).get(name)
                    self._replace(name, self.spark.createDataFrame([], schema) if seed is None else seed)
                self._serve(self.registry_db, name, self._current_folder(name))
        counts = [(name, self.registry(name).count(), len(schema)) for name, schema in REGISTRIES.items()]
        return self.spark.createDataFrame(counts, "registry string, n_rows long, n_columns int")

    def _current_folder(self, name: str) -> str:
        return list(lake.version_folders(self.spark, self.registry_path(name)).values())[-1]

    def _append(self, name: str, rows: DataFrame) -> None:
        with self._lock:
            rows.select(*REGISTRIES[name].fieldNames()).write.mode("append").parquet(self._current_folder(name))

    def _gathered(self, rows: Iterable[tuple], schema) -> DataFrame:
        """A table of rows that arrive one by one, saved piece by piece so that few of them are held."""
        pieces = [cut(self.spark.createDataFrame(some, schema)) for some in batched(rows, 100_000)]
        return reduce(DataFrame.union, pieces) if pieces else self.spark.createDataFrame([], schema)

    def _replace(self, name: str, rows: DataFrame) -> None:
        """Write ``rows`` as the next version of a registry; readers switch to it at once."""
        lake.write_version(rows.select(*REGISTRIES[name].fieldNames()), self.registry_path(name))

    # -- registration -----------------------------------------------------------------------

    def register_connections(self, payloads: DataFrame) -> DataFrame:
        """Register connection payloads (their conn_id is ignored) and report per fingerprint.

        Status: 'duplicate' when the configuration is already registered, 'registered' when the
        probe query answered and one row was appended, 'invalid' otherwise.  The saved id is
        derived from the fingerprint, so equal configurations get equal ids in every run.
        """
        fields = [c for c in schemas.CONNECTIONS.fieldNames() if c != "conn_id"]
        known = self.connections.select(config_fingerprint().alias("fingerprint"), F.lit(True).alias("known")).distinct()
        batch = cut(
            payloads.withColumn("fingerprint", config_fingerprint()).groupBy("fingerprint")
            .agg(F.count(F.lit(1)).alias("n_payloads"), F.min_by(F.struct(*fields), F.struct("conn_id")).alias("config"))
            .withColumn("conn_id", F.concat(F.lit("conn-"), F.substring("fingerprint", 1, 20)))
            .join(known, "fingerprint", "left"))

        def answers(conn: dict) -> tuple[str, bool]:
            try:
                self.source_for(conn).probe()
                return conn["conn_id"], True
            except Exception:
                return conn["conn_id"], False

        new = batch.where("known IS NULL").select("conn_id", "config.*")
        answered = self.spark.createDataFrame(side_by_side(answers, (r.asDict() for r in new.toLocalIterator())),
                                              "conn_id string, answered boolean")
        self._append("connections", new.join(answered.where("answered"), "conn_id", "left_semi"))
        status = F.when(F.col("known"), "duplicate").when(F.col("answered"), "registered").otherwise("invalid")
        return batch.join(answered, "conn_id", "left").select("fingerprint", "n_payloads", "conn_id", status.alias("status"))

    def register_connection(self, **payload) -> str:
        """Register one connection and return its id; raises :class:`DuplicateError` or :class:`MirrorError`."""
        row = tuple(payload.get(c) for c in schemas.CONNECTIONS.fieldNames())
        found = self.register_connections(self.spark.createDataFrame([row], schemas.CONNECTIONS)).first()
        if found["status"] == "duplicate":
            raise DuplicateError(f"this configuration is registered as {found['conn_id']}")
        if found["status"] == "invalid":
            raise MirrorError("the connection does not answer its probe query")
        return found["conn_id"]

    def register_mirrors(self, payloads: DataFrame) -> DataFrame:
        """Register mirror payloads and report per distinct (source_table, lake_db, lake_table).

        Refused: 'duplicate' (the registry has this triple), 'orphan' (no payload names a registered
        connection), 'bad_schedule' (cutoff fields are not 0-23 / 0-59 as one or two digits),
        'unreachable' (the source cannot be counted, or the lake location not written) and 'name_taken' (the lake name, compared
        case-insensitively, belongs to a registered mirror, to one of this batch that comes first by
        its triple, or to a table that is no mirror).  The rest get an empty clone of the source
        schema as version 0, and are appended to the registry.
        """
        key = ["source_table", "lake_db", "lake_table"]
        conn_ids = self.connections.select("conn_id", F.lit(True).alias("known")).distinct()
        first = (payloads.join(conn_ids, "conn_id", "left").withColumn("known", F.coalesce("known", F.lit(False)))
                 .groupBy(*key).agg(
                     F.count(F.lit(1)).alias("n_payloads"), F.max("known").alias("conn_found"),
                     F.min_by(F.struct(*schemas.MIRRORS.fieldNames()), F.struct(~F.col("known"), "table_id")).alias("row"))
                 .withColumn("schedule_ok", schedule_ok(F.col("row.etl_hour"), F.col("row.etl_minutes"))))
        first = first.select("*", F.lower("lake_db").alias("_db"), F.lower("lake_table").alias("_table"),
                             F.col("row.conn_id").alias("conn_id"))
        registered = self.mirrors.select(*key, F.lit(True).alias("duplicate")).distinct()
        taken = self.mirrors.select(F.lower("lake_db").alias("_db"), F.lower("lake_table").alias("_table"), F.lit(True).alias("taken")).distinct()
        candidates = cut(first.join(registered, key, "left").join(taken, ["_db", "_table"], "left"))
        wanted = candidates.where("conn_found AND schedule_ok AND duplicate IS NULL AND taken IS NULL")
        sources = self._sources()

        def answers(row) -> tuple[str, str, bool]:
            try:
                sources[row["conn_id"]].read(row["source_table"], row["read_options"]).count()
                return row["conn_id"], row["source_table"], True
            except Exception:
                return row["conn_id"], row["source_table"], False

        to_count = wanted.groupBy("conn_id", "source_table").agg(F.first("row.read_options").alias("read_options"))
        answered = self._gathered(each_side_by_side(answers, to_count.toLocalIterator()),
                                  "conn_id string, source_table string, answered boolean")
        same_name = Window.partitionBy("_db", "_table")
        earlier = same_name.orderBy(*key).rowsBetween(Window.unboundedPreceding, -1)
        may_claim = F.coalesce("answered", F.lit(False)) & F.col("duplicate").isNull() & F.col("taken").isNull() & F.col("schedule_ok")
        decided = cut(
            candidates.join(answered, ["conn_id", "source_table"], "left")
            .withColumn("lake_name_shared", F.count(F.lit(1)).over(same_name) > 1)
            .withColumn("claimed", F.coalesce(F.max(may_claim).over(earlier), F.lit(False)))
            .withColumn("status", F.when(F.col("duplicate"), "duplicate").when(~F.col("conn_found"), "orphan")
                        .when(~F.col("schedule_ok"), "bad_schedule").when(F.col("taken") | F.col("claimed"), "name_taken")
                        .when(F.col("answered"), "registered").otherwise("unreachable")))
        accepted = decided.where("status = 'registered'")

        empty = {}

        def clone(row) -> tuple:
            m, logged, refused = row["row"].asDict(), None, None
            try:
                logged = self._clone(m, sources[m["conn_id"]], empty)
            except MirrorError:
                refused = "name_taken"
            except Exception:  # its lake location cannot be written
                refused = "unreachable"
            return m["source_table"], m["lake_db"], m["lake_table"], refused, logged

        made = self._gathered(each_side_by_side(clone, accepted.select("row").toLocalIterator()), T.StructType([
            *(T.StructField(c, T.StringType()) for c in (*key, "refused")), T.StructField("logged", schemas.REFRESH_LOG)]))
        self._append("refresh_log", made.where("logged IS NOT NULL").select("logged.*"))
        made = made.drop("logged")
        self._append("mirrors", accepted.join(made.where("refused IS NULL"), key, "left_semi").select("row.*"))
        return decided.join(made, key, "left").select(
            *key, "n_payloads", "conn_found", "schedule_ok", "lake_name_shared",
            F.coalesce("refused", "status").alias("status"))

    def register_mirror(self, **payload) -> None:
        """Register one mirror; raises :class:`DuplicateError`, or :class:`MirrorError` with what was refused."""
        row = tuple(payload.get(c) for c in schemas.MIRRORS.fieldNames())
        status = self.register_mirrors(self.spark.createDataFrame([row], schemas.MIRRORS)).first()["status"]
        if status == "duplicate":
            raise DuplicateError(f"{payload['source_table']} is registered as {payload['lake_db']}.{payload['lake_table']}")
        if status != "registered":
            raise MirrorError(f"mirror {payload['lake_db']}.{payload['lake_table']} was refused: {status}")

    def delete_mirrors(self, ids: DataFrame | list[str]) -> None:
        """Remove every registry row that carries one of ``ids``; lake tables and refresh history stay."""
        if not isinstance(ids, DataFrame):
            ids = self.spark.createDataFrame([(i,) for i in ids], "table_id string")
        with self._lock:
            self._replace("mirrors", registry.surviving_rows(self.mirrors, ids))
            self._serve(self.registry_db, "mirrors", self._current_folder("mirrors"))

    # -- lookups ----------------------------------------------------------------------------

    def mirrors_of(self, *ids: str) -> list[dict]:
        """One registry row for each lake table that carries one of ``ids``; unknown ids raise."""
        rows = self._by_name(self.mirrors.where(F.col("table_id").isin(*ids)))
        missing = sorted(set(ids) - {r["table_id"] for r in rows})
        if missing:
            raise MirrorError(f"no mirror is registered under id {', '.join(map(repr, missing))}")
        return rows

    @staticmethod
    def _by_name(mirrors: DataFrame) -> list[dict]:
        """The first row of each lake name."""
        found = {}
        for r in mirrors.orderBy("lake_db", "lake_table", "table_id", "source_table").collect():
            found.setdefault((r["lake_db"].lower(), r["lake_table"].lower()), r.asDict())
        return list(found.values())

    def mirror(self, key: str | dict) -> dict:
        """The registry row of an id; a row is returned as it is."""
        if isinstance(key, dict):
            return key
        found = self.mirrors_of(key)
        if len(found) > 1:
            raise MirrorError(f"id {key!r} names {len(found)} lake tables; pass the registry row of one")
        return found[0]

    def _sources(self) -> dict:
        """The source of every registered connection id (the registry is a short list)."""
        return {row["conn_id"]: self.source_for(row.asDict()) for row in self.connections.dropDuplicates(["conn_id"]).collect()}

    def source_rows(self, key: str | dict) -> DataFrame:
        """The source table of a mirror as it is now."""
        m = self.mirror(key)
        rows = self.connections.where(F.col("conn_id") == m["conn_id"]).limit(1).collect()
        if not rows:
            raise MirrorError(f"connection {m['conn_id']!r} is not registered")
        return self.source_for(rows[0].asDict()).read(m["source_table"], m["read_options"])

    def snapshots(self, mirrors: list[dict]) -> DataFrame:
        """The refresh log of each mirror, with its place ``n`` in the list.

        Where lake tables share an id, each has the rows of its own snapshots.
        """
        wanted = self.spark.createDataFrame([(n, m["table_id"], self.snapshot_folder(m) + "/") for n, m in enumerate(mirrors)],
                                            "n int, table_id string, folder string")
        ids = sorted({m["table_id"] for m in mirrors})
        shared = (self.mirrors.where(F.col("table_id").isin(*ids)).groupBy("table_id")
                  .agg((F.count_distinct(F.lower("lake_db"), F.lower("lake_table")) > 1).alias("shared")))
        return (self.refresh_log.where(F.col("table_id").isin(*ids)).join(F.broadcast(wanted), "table_id").join(F.broadcast(shared), "table_id", "left")
                .where(~F.coalesce("shared", F.lit(False)) | F.col("path").startswith(F.col("folder"))).drop("folder", "shared"))

    def states(self, mirrors: list[dict], now=None) -> list[dict]:
        """What is served of each mirror, and whether it is ``stale`` at ``now``, decided in one plan."""
        if not mirrors:
            return []
        at = now_literal(stamp_text(as_time(now)))
        stamped, written = (F.when(F.col(c).isNotNull(), F.col("version")) for c in ("stamp", "path"))
        logged = self.snapshots(mirrors).groupBy("n").agg(
            F.max("version").alias("last"), F.max_by("stamp", stamped).alias("last_stamp"),
            F.max_by(F.struct("version", "path", "stamp", "n_rows"), written).alias("served"))
        schedules = self.spark.createDataFrame([(n, m["etl_hour"], m["etl_minutes"]) for n, m in enumerate(mirrors)],
                                               "n int, etl_hour string, etl_minutes string")
        reason = freshness.reason_expr(previous_cutoff(at, F.col("etl_hour"), F.col("etl_minutes")), F.col("last_stamp"), at)
        found = schedules.join(logged, "n", "left").select("n", "last", "served.*", (reason != "fresh").alias("stale"))
        return [r.asDict() for r in found.orderBy("n").collect()]

    # -- lake names -------------------------------------------------------------------------

    def snapshot_folder(self, key: str | dict) -> str:
        """Folder of a mirror's snapshots: under its ``lake_location`` if it has one."""
        m = self.mirror(key)
        root = (m["lake_location"] or "").strip().rstrip("/") or f"{self.root}/snapshots"
        return f"{root}/{quote(m['table_id'], safe='')}/{quote(m['lake_db'], safe='')}.{quote(m['lake_table'], safe='')}"

    def _snapshot_folders(self) -> Column:
        """:meth:`snapshot_folder` of every row of a mirror registry."""
        def quoted(name: str) -> Column:
            text = F.url_encode(F.col(name))  # leaves '*' as it is, and writes a space as '+'
            for found, wanted in (("+", "%20"), ("*", "%2A"), ("%7E", "~")):
                text = F.replace(text, F.lit(found), F.lit(wanted))
            return text

        space = r"[\s\x1c-\x1f]"
        own = F.regexp_replace(F.coalesce("lake_location", F.lit("")), rf"(?U)^{space}+|{space}+$", "")
        own = F.regexp_replace(own, "/+$", "")
        root = F.when(own == "", f"{self.root}/snapshots").otherwise(own)
        return F.concat(root, F.lit("/"), quoted("table_id"), F.lit("/"), quoted("lake_db"), F.lit("."), quoted("lake_table"))

    def _owns(self, full: str) -> bool | None:
        """Whether the table is this lake's own; None if there is none."""
        if not self.spark.catalog.tableExists(full):
            return None
        return (OWNER, self.root) in {tuple(r) for r in self.spark.sql(f"SHOW TBLPROPERTIES {full}").collect()}

    def check_name(self, lake_db: str, lake_table: str) -> bool:
        """Whether the lake name serves a table of this lake; raises when it is somebody else's."""
        owned = self._owns(f"{_quote(lake_db)}.{_quote(lake_table)}")
        if owned is False:
            raise MirrorError(f"{lake_db}.{lake_table} is a table that this lake does not own")
        return bool(owned)

    def _serve(self, lake_db: str, lake_table: str, path: str, schema: T.StructType | None = None) -> None:
        """Serve ``path`` under ``lake_db.lake_table`` with the columns it has: ``schema``, if that is known.

        Only the catalog entry is replaced.  Files stay, so readers of the old snapshot go on.
        """
        full = f"{_quote(lake_db)}.{_quote(lake_table)}"
        with self._serving[lake_db.lower(), lake_table.lower()]:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(lake_db)} LOCATION {_text(f'{self.root}/catalog/{lake_db}')}")
            if self.check_name(lake_db, lake_table):
                if self.spark.table(full).schema == self.spark.read.parquet(path).schema:
                    self.spark.sql(f"ALTER TABLE {full} SET LOCATION {_text(path)}")
                    self.spark.sql(f"REFRESH TABLE {full}")
                    return
                self.spark.sql(f"DROP TABLE {full}")
            # DDL has no place for the metadata of columns; Spark then finds the columns in the files.
            known = schema is not None and not any(f.metadata for f in schema)
            self.spark.sql(f"CREATE TABLE {full} {f'({schema.toDDL()})' if known else ''} USING parquet LOCATION {_text(path)} TBLPROPERTIES ({_text(OWNER)} = {_text(self.root)})")

    # -- copies -----------------------------------------------------------------------------

    def _clone(self, m: dict, source, empty: dict) -> tuple | None:
        """Create the empty lake table of a mirror and return its log row; None if the lake has its copies already.

        ``empty`` keeps the folder written for each set of columns: the parts of a divided source
        table have the same ones, and get copies of its files.
        """
        if self.check_name(m["lake_db"], m["lake_table"]):
            return None
        folder = self.snapshot_folder(m)
        kept = list(lake.version_folders(self.spark, folder).values())
        if kept:
            self._serve(m["lake_db"], m["lake_table"], kept[-1])
            return None
        rows = source.read(m["source_table"], m["read_options"])
        columns = rows.schema.json()
        if columns in empty:
            written, schema = empty[columns]
            path = lake.copy_version(self.spark, written, folder, 0)
        else:
            lake.write_version_at(rows.limit(0), folder, 0)
            path = lake.version_folders(self.spark, folder)[0]
            schema = self.spark.read.parquet(path).schema
            empty[columns] = path, schema
        self._serve(m["lake_db"], m["lake_table"], path, schema)
        return m["table_id"], 0, as_time(None), "CREATE TABLE AS SELECT", None, path, 0

    def clone_schema(self, key: str | dict) -> DataFrame:
        """Create the empty lake table of a mirror with its source's columns, as version 0.

        A lake table left by a former mirror of that name is adopted and nothing is written; a table
        that this lake does not own is refused.  Returns (position, column_name, data_type, n_rows)
        of the served table.
        """
        m = self.mirror(key)
        row = self._clone(m, self._sources()[m["conn_id"]], {})
        if row:
            self._append("refresh_log", self.spark.createDataFrame([row], schemas.REFRESH_LOG))
        served = self.spark.table(f"{_quote(m['lake_db'])}.{_quote(m['lake_table'])}")
        n_rows = served.count()
        cols = [(i + 1, f.name, f.dataType.simpleString().upper(), n_rows)
                for i, f in enumerate(served.schema.fields)]
        return self.spark.createDataFrame(cols, "position int, column_name string, data_type string, n_rows long")

    def refresh(self, key: str | dict, now=None) -> dict:
        """Copy the mirror's whole source into a new snapshot, log it and serve it."""
        m = self.mirror(key)
        return self._copy(m, self.states([m], now)[0]["last"], now)

    def _copy(self, m: dict, last: int | None, now) -> dict:
        start = stamp_text(as_time(now))
        self.check_name(m["lake_db"], m["lake_table"])
        source, folder = self.source_rows(m), self.snapshot_folder(m)
        version = max([0 if last is None else last, *lake.list_versions(self.spark, folder, committed=False)]) + 1
        path = lake.version_path(folder, version)
        source.write.mode("errorifexists").parquet(path)
        n_rows = self.spark.read.parquet(path).count()
        row = (m["table_id"], version, as_time(None), "WRITE", start, path, n_rows)
        self._append("refresh_log", self.spark.createDataFrame([row], schemas.REFRESH_LOG))
        self._serve(m["lake_db"], m["lake_table"], path)
        return {"table_id": m["table_id"], "version": version, "n_rows": n_rows, "stamp": start, "path": path}

    def refresh_if_stale(self, key: str | dict, now=None) -> dict:
        """Refresh one mirror when it is stale at ``now``: status refreshed, skipped or failed."""
        return self._refresh_stale([self.mirror(key)], now, 1)[0]

    def _refresh_stale(self, mirrors: list[dict], now, concurrency: int) -> list[dict]:
        def outcome(m: dict, state: dict) -> dict:
            if not state["stale"]:
                return {"table_id": m["table_id"], "status": "skipped", **{c: state[c] for c in ("version", "n_rows", "stamp")}, "error": None}
            # One caller at a time copies a mirror; those that waited find it fresh.
            with self._copying[m["lake_db"].lower(), m["lake_table"].lower()]:
                state = self.states([m], now)[0]
                if not state["stale"]:
                    return outcome(m, state)
                try:
                    return {"status": "refreshed", "error": None, **self._copy(m, state["last"], now)}
                except Exception as exc:
                    return {"table_id": m["table_id"], "status": "failed", **{c: state[c] for c in ("version", "n_rows", "stamp")}, "error": first_line(exc)}

        return side_by_side(lambda pair: outcome(*pair), zip(mirrors, self.states(mirrors, now)), concurrency)

    def refresh_many(self, keys, now=None, concurrency: int = DEFAULT_CONCURRENCY) -> DataFrame:
        """Refresh each distinct mirror if stale, at most ``concurrency`` copies at once.

        An id stands for every mirror that carries it, each with its own row.  An unknown id is
        reported as failed.
        """
        ids, rows = {k for k in keys if not isinstance(k, dict)}, [k for k in keys if isinstance(k, dict)]
        known = self._by_name(self.mirrors.where(F.col("table_id").isin(*ids))) if ids else []
        wanted = {(m["lake_db"].lower(), m["lake_table"].lower()): m for m in known + rows}
        outcomes = self._refresh_stale(list(wanted.values()), now, concurrency)
        outcomes += [{"table_id": i, "status": "failed", "error": f"no mirror is registered under id {i!r}"}
                     for i in sorted(ids - {m["table_id"] for m in known})]
        return self.spark.createDataFrame([tuple(o.get(f) for f in OUTCOME_SCHEMA.fieldNames()) for o in outcomes], OUTCOME_SCHEMA)

    def refresh_workload(self, statements: DataFrame, start=None, end=None, now=None) -> DataFrame:
        """Refresh once each stale mirror that logged statements of a time window read."""
        plan = reads.workload_refresh_plan(statements, self.mirrors, self.refresh_log, start, end, stamp_text(as_time(now)))
        return self.refresh_many([r["table_id"] for r in plan.select("table_id").toLocalIterator()], now)

    # -- read-through SQL -------------------------------------------------------------------

    def _lake_name(self, parts: tuple[str, ...]) -> tuple[str, str] | None:
        """The database and table that Spark resolves a name to; None for views of the session and other catalogs."""
        catalog = self.spark.catalog
        if len(parts) == 1:
            try:
                return None if catalog.getTable(_quote(parts[0])).isTemporary else (catalog.currentDatabase(), parts[0])
            except Exception:  # there is no such table yet
                return catalog.currentDatabase(), parts[0]
        if len(parts) == 3 and parts[0].lower() != catalog.currentCatalog().lower():
            return None
        return (parts[-2], parts[-1]) if len(parts) < 4 else None

    def _mirrors_named(self, names: Iterable[tuple[str, ...]]) -> dict[tuple[str, ...], dict]:
        """The mirror behind each name that has one, by the session's rule for upper and lower case."""
        exact = self.spark.conf.get("spark.sql.caseSensitive") == "true"
        folded = (lambda pair: pair) if exact else (lambda pair: (pair[0].lower(), pair[1].lower()))
        places = {parts: folded(place) for parts in set(names) if (place := self._lake_name(parts))}
        if not places:
            return {}
        column = F.col if exact else F.lower
        wanted = self.spark.createDataFrame(sorted(set(places.values())), "_db string, _table string")
        rows = self._by_name(self.mirrors.join(F.broadcast(wanted), (column("lake_db") == F.col("_db")) & (column("lake_table") == F.col("_table")), "left_semi"))
        found = {folded((m["lake_db"], m["lake_table"])): m for m in rows}
        return {parts: found[place] for parts, place in places.items() if place in found}

    def sql(self, sql_text: str, now=None, allow_stale: bool = False, concurrency: int = DEFAULT_CONCURRENCY,
            extra_tables: Iterable[str] = ()) -> DataFrame:
        """Refresh the stale mirrors ``sql_text`` reads, then run it unchanged.

        Views are not opened: pass the mirrors behind them as ``extra_tables``, written ``db.table``.
        Raises :class:`MirrorError` when a refresh fails, unless ``allow_stale`` is set, in which
        case the statement reads the snapshot still served.
        """
        names = [r.parts for r in relations(self.spark, sql_text)] + [tuple(t.replace("`", "").split(".")) for t in extra_tables]
        stale = self._refresh_stale(list(self._mirrors_named(names).values()), now, concurrency)
        failed = [o for o in stale if o["status"] == "failed"]
        if failed and not allow_stale:
            raise MirrorError("refresh failed for " + ", ".join(f"{o['table_id']}: {o['error']}" for o in failed))
        return self.spark.sql(sql_text)

    def sql_as_of(self, sql_text: str, at) -> DataFrame:
        """Run ``sql_text`` over the mirrors as they stood at ``at``: each at its latest refresh stamped until then.

        Refreshes nothing, reads no source and leaves the lake names alone: the statement is bound to
        the snapshot folders.  A mirror not refreshed by then raises.  Other tables are read as they are.
        """
        read = relations(self.spark, sql_text)
        named = self._mirrors_named(r.parts for r in read)
        mirrors = list(named.values())
        paths = {}
        if mirrors:
            stamp = parse_stamp(F.col("stamp"))
            then = self.snapshots(mirrors).where(F.col("path").isNotNull() & (stamp <= now_literal(as_time(at))))
            paths = {r["n"]: r["path"] for r in then.groupBy("n").agg(F.max_by("path", F.struct(stamp, "version")).alias("path")).collect()}
        missing = [f"{m['lake_db']}.{m['lake_table']}" for n, m in enumerate(mirrors) if n not in paths]
        if missing:
            raise MirrorError(f"not refreshed by {at}: {', '.join(missing)}")
        by_name = {parts: paths[n] for n, parts in enumerate(named)}
        return self.spark.sql(bound(sql_text, [(r, by_name[r.parts]) for r in read if r.parts in by_name]))

    # -- upkeep -----------------------------------------------------------------------------

    def recover(self, mirrors: DataFrame | None = None, refresh_log: DataFrame | None = None) -> DataFrame:
        """Re-create every registered lake name from the refresh log alone; no source is read.

        Returns the plan: per registered id the served version, path, stamp and row count.  A lake
        name whose snapshot folder is gone is left out.
        """
        mirrors, log = (mirrors if mirrors is not None else self.mirrors), (refresh_log if refresh_log is not None else self.refresh_log)
        names = mirrors.groupBy("table_id", "lake_db", "lake_table").agg(F.first("lake_location").alias("lake_location"))
        # Lake names that share an id are served from their own folders, others from any ('').
        shared = F.count(F.lit(1)).over(Window.partitionBy("table_id")) > 1
        names = names.withColumn("folder", F.when(shared, self._snapshot_folders()).otherwise(""))
        written = log.where("path IS NOT NULL").withColumn("own", F.regexp_replace("path", "/[^/]*$", ""))
        newest = (written.withColumn("folder", F.explode(F.array(F.lit(""), "own"))).groupBy("table_id", "folder")
                  .agg(F.max_by("path", F.struct("version", "own", "path")).alias("path")))
        served = names.join(newest, ["table_id", "folder"]).select(
            "lake_db", "lake_table", "path", F.regexp_extract("path", "^([^:/]+:(//[^/]*)?)?", 0).alias("store"))
        # Stores are few: those that cannot be reached are found first, and their snapshots left out.
        stores = served.groupBy("store").agg(F.min("path").alias("path")).collect()
        answers = side_by_side(lambda row: lake.is_reachable(self.spark, row["path"]), stores)
        reached = [row["store"] for row, answer in zip(stores, answers) if answer]

        def serve(row) -> None:
            if lake.is_committed(self.spark, row["path"]):
                self._serve(row["lake_db"], row["lake_table"], row["path"])

        if reached:
            for _ in each_side_by_side(serve, served.where(F.col("store").isin(reached)).toLocalIterator()):
                pass
        return freshness.session_recover_plan(mirrors, log)

    def schema_drift(self) -> DataFrame:
        """Columns that differ between each served snapshot and its source, before a refresh.

        One row per (lake table, column_name) that was added at the source, removed from it, or
        whose type changed: (table_id, lake_db, lake_table, column_name, lake_type, source_type,
        change).  Only schemas are read: the JDBC source answers with its result metadata, the
        snapshot with its Parquet footers.  Mirrors without a snapshot or whose source fails are
        skipped.
        """
        mirrors, sources = self._by_name(self.mirrors), self._sources()

        def changes(pair) -> list[tuple]:
            m, state = pair
            try:
                source = sources[m["conn_id"]].read(m["source_table"], m["read_options"]).schema
            except Exception:
                return []
            if state["path"] is None:
                return []
            lake_types, source_types = ({f.name: f.dataType.simpleString() for f in schema}
                                        for schema in (self.spark.read.parquet(state["path"]).schema, source))
            kinds = {c: "added" if c not in lake_types else "removed" if c not in source_types else "retyped"
                     for c in lake_types | source_types if lake_types.get(c) != source_types.get(c)}
            return [(m["table_id"], m["lake_db"], m["lake_table"], c, lake_types.get(c), source_types.get(c), kind) for c, kind in kinds.items()]

        found = side_by_side(changes, zip(mirrors, self.states(mirrors)))
        return self.spark.createDataFrame([row for rows in found for row in rows], (
            "table_id string, lake_db string, lake_table string, column_name string, lake_type string, source_type string, change string"))

    def check_sources(self, mirrors: DataFrame | None = None) -> DataFrame:
        """Count every source of ``mirrors`` (default: the registry), side by side; failures are reported."""
        sources = self._sources()

        def counted(r) -> tuple:
            try:
                if r["conn_id"] not in sources:
                    raise MirrorError(f"connection {r['conn_id']!r} is not registered")
                return r["source_table"], True, sources[r["conn_id"]].read(r["source_table"], r["read_options"]).count(), None
            except Exception as exc:
                return r["source_table"], False, None, first_line(exc)

        wanted = (self.mirrors if mirrors is None else mirrors).dropDuplicates(["conn_id", "source_table"])
        return self.spark.createDataFrame(side_by_side(counted, wanted.toLocalIterator()), "source string, ok boolean, n_rows long, error string")


def bound(sql_text: str, places: list[tuple[Relation, str]]) -> str:
    """``sql_text`` with some of its relations replaced by Parquet folders, under the names they had."""
    for relation, path in sorted(places, key=lambda place: -place[0].start):
        alias = "" if relation.has_alias else f" AS {_quote(relation.parts[-1])}"
        sql_text = f"{sql_text[:relation.start]}parquet.{_quote(path)}{alias}{sql_text[relation.stop:]}"
    return sql_text
