"""Connection configuration: fingerprint, full JDBC URL and staging account."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fields of a connection that make up its configuration, in ascending name order (conn_id is not one).
FINGERPRINT_FIELDS = [
    "jdbc_options", "jdbc_url", "password_key", "password_scope", "probe_query", "staging_uri",
    "storage_key", "storage_scope",
]


def sorted_map(m: Column) -> Column:
    return F.map_from_entries(F.array_sort(F.map_entries(m)))


def json_string(c: Column) -> Column:
    """JSON text of a string value (``null`` for NULL), escaped, non-ASCII left as is."""
    j = F.to_json(F.array(c))
    return F.substring(j, F.lit(2), F.length(j) - 2)


def canonical_json(cols: dict) -> Column:
    """Canonical JSON of a config: keys ascending, no spaces, NULL written as null."""
    pieces = [F.lit("{")]
    for i, name in enumerate(FINGERPRINT_FIELDS):
        c = cols[name]
        value = F.coalesce(F.to_json(sorted_map(c)), F.lit("null")) if name == "jdbc_options" else json_string(c)
        pieces += [F.lit(("," if i else "") + f'"{name}":'), value]
    pieces.append(F.lit("}"))
    return F.concat(*pieces)


def config_fingerprint(cols: dict | None = None) -> Column:
    """Lower-case hex MD5 of the canonical JSON of every connection field but its id."""
    cols = cols or {n: F.col(n) for n in FINGERPRINT_FIELDS}
    return F.md5(F.encode(canonical_json(cols), "UTF-8"))


def connection_url(jdbc_url: Column, options: Column) -> Column:
    """``url;k=v;...;password=***`` with keys ascending and no escaping; ``url;;password=***`` for no options."""
    entries = F.array_sort(F.map_entries(F.coalesce(options, F.create_map().cast("map<string,string>"))))
    kv = F.array_join(F.transform(entries, lambda e: F.concat(e["key"], F.lit("="), F.coalesce(e["value"], F.lit("")))), ";")
    return F.when(jdbc_url.isNotNull(), F.concat(jdbc_url, F.lit(";"), kv, F.lit(";password=***")))


def staging_account(uri: Column) -> Column:
    """Text after the first '@' up to the next '@' or '.', or to the end; NULL without '@'."""
    after = F.substring_index(F.substring(uri, F.locate("@", uri) + 1, 1 << 30), "@", 1)
    return F.when(F.locate("@", uri) > 0, F.substring_index(after, ".", 1))
