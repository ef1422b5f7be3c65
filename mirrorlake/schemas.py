"""Fixed schemas of the registries, logs and listings the library reads and writes."""

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_TS = T.TimestampNTZType()
_MAP = T.MapType(T.StringType(), T.StringType())


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CONNECTIONS = _struct(
    ("conn_id", _S), ("jdbc_url", _S), ("jdbc_options", _MAP), ("password_scope", _S),
    ("password_key", _S), ("storage_scope", _S), ("storage_key", _S), ("staging_uri", _S),
    ("probe_query", _S),
)

MIRRORS = _struct(
    ("table_id", _S), ("conn_id", _S), ("source_table", _S), ("lake_db", _S),
    ("lake_table", _S), ("lake_location", _S), ("etl_hour", _S), ("etl_minutes", _S),
    ("read_options", _MAP),
)

REFRESH_LOG = _struct(
    ("table_id", _S), ("version", _L), ("logged_at", _TS), ("operation", _S), ("stamp", _S),
    ("path", _S), ("n_rows", _L),
)

STATEMENTS = _struct(
    ("stmt_id", _L), ("user_name", _S), ("submitted_at", _TS), ("sql_text", _S),
    ("extra_tables", T.ArrayType(T.StringType())),
)

REFRESH_RUNS = _struct(
    ("run_id", _L), ("table_id", _S), ("stmt_id", _L), ("submitted_at", _TS),
    ("polled_at", _TS), ("life_cycle_state", _S), ("result_state", _S), ("started_at", _TS),
    ("ended_at", _TS), ("state_message", _S),
)

MEMBERSHIPS = _struct(("user_name", _S), ("group_name", _S))

STORAGE_REGISTRATIONS = _struct(
    ("reg_seq", _L), ("storage_name", _S), ("auth_kind", _S), ("root_uri", _S), ("groups", _S),
    ("options", _MAP), ("secret_scope", _S), ("secret_key", _S), ("registered_at", _TS),
)

FILE_INVENTORY = _struct(
    ("storage_name", _S), ("path", _S), ("size_bytes", _L), ("modified_at", _TS),
    ("is_dir", T.BooleanType()),
)

VIEW_DEPS = _struct(("view_db", _S), ("view_name", _S), ("ref_name", _S))

COPY_PARTITIONS = _struct(
    ("table_id", _S), ("version", _L), ("path", _S), ("partition_no", _L), ("attempt", _L), ("lower_key", _L), ("upper_key", _L),
    ("min_key", _L), ("max_key", _L), ("n_rows", _L), ("started_at", _TS), ("ended_at", _TS),
)

BY_NAME = {
    "connections": CONNECTIONS,
    "mirrors": MIRRORS,
    "refresh_log": REFRESH_LOG,
    "statements": STATEMENTS,
    "refresh_runs": REFRESH_RUNS,
    "memberships": MEMBERSHIPS,
    "storage_registrations": STORAGE_REGISTRATIONS,
    "file_inventory": FILE_INVENTORY,
    "view_deps": VIEW_DEPS,
    "copy_partitions": COPY_PARTITIONS,
}
