"""Table names as typed: split into catalog, database and table."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_parts(raw: Column) -> Column:
    """``STRUCT<catalog, database, table>`` of a typed name.

    Every backtick is removed, then the text is split on '.', so a dot inside backticks still
    splits.  One part gets database ``default``; three parts carry a catalog; four or more give
    all-NULL parts.  No trimming or case change.  A NULL name gives NULL parts.
    """
    parts = F.split(F.replace(raw, F.lit("`"), F.lit("")), r"\.", -1)
    n = F.size(parts)

    def at(i):
        return F.try_element_at(parts, F.lit(i))

    catalog = F.when(n == 3, at(1))
    database = F.when(n == 1, F.lit("default")).when(n == 2, at(1)).when(n == 3, at(2))
    table = F.when(n == 1, at(1)).when(n == 2, at(2)).when(n == 3, at(3))
    none = F.lit(None).cast("string")
    return F.when(
        raw.isNull(),
        F.struct(none.alias("catalog"), none.alias("database"), none.alias("table")),
    ).otherwise(F.struct(catalog.alias("catalog"), database.alias("database"), table.alias("table")))
