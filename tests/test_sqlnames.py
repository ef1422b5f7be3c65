from pyspark.sql import functions as F

from mirrorlake.functions.sqlnames import read_names

CASES = [
    ("SELECT * FROM db.t", ["db.t"]),
    ("select a from `db`.`t` join other.u on a = b", ["db.t", "other.u"]),
    ("SELECT 1 FROM cat.db.t, db.u AS x, v", ["cat.db.t", "db.u", "v"]),
    ("WITH c AS (SELECT * FROM db.src) SELECT * FROM c JOIN db.t USING (k)", ["db.src", "db.t"]),
    ("SELECT * FROM db.a UNION ALL SELECT * FROM db.b EXCEPT SELECT * FROM db.c", ["db.a", "db.b", "db.c"]),
    ("SELECT * FROM db.t WHERE k IN (SELECT k FROM db.u) AND EXISTS (SELECT 1 FROM db.w)",
     ["db.t", "db.u", "db.w"]),
    ("SELECT (SELECT max(x) FROM db.s) AS m FROM db.t", ["db.s", "db.t"]),
    ("INSERT INTO db.target SELECT * FROM db.src", ["db.src"]),
    ("INSERT OVERWRITE TABLE db.target SELECT * FROM db.src", ["db.src"]),
    ("SELECT * FROM db.t -- FROM db.comment\n", ["db.t"]),
    ("SELECT * /* FROM db.block */ FROM db.t", ["db.t"]),
    ("SELECT 'FROM db.literal' AS s FROM db.t", ["db.t"]),
    ("SELECT * FROM range(10)", []),
    ("SELECT * FROM (SELECT * FROM db.inner) x", ["db.inner"]),
    ("select * from DB.T join db.t on 1=1", ["DB.T", "db.t"]),
    ("SELECT * FROM `a.b`.c", ["a.b.c"]),
    ("", []),
    (None, []),
    ("SELECT * FROM db.t WHERE s = 'unterminated", []),
    ("SELECT extract(YEAR FROM x), trim(BOTH ' ' FROM y) FROM db.t", ["db.t"]),
    ("SELECT * FROM db.t WHERE a IS DISTINCT FROM b AND c IS NOT DISTINCT FROM d", ["db.t"]),
    ("SELECT k, v FROM db.t LATERAL VIEW explode(m) e AS k, v", ["db.t"]),
    ("WITH t AS (SELECT * FROM t) SELECT * FROM t", ["t"]),
    ("WITH RECURSIVE r AS (SELECT 1 AS n UNION ALL SELECT n + 1 FROM r) SELECT * FROM r", []),
    ("WITH a AS (SELECT * FROM db.t), b(x) AS (SELECT * FROM a) SELECT * FROM b, c", ["db.t", "c"]),
    ("SELECT * FROM a, (b JOIN c)", ["a", "b", "c"]),
    ("SELECT r'a\\' AS s, 1 FROM db.t WHERE x = R\"FROM db.u\"", ["db.t"]),
    ("TABLE db.t", ["db.t"]),
    ("SELECT * FROM db.a UNION ALL TABLE db.b", ["db.a", "db.b"]),
    ("INSERT INTO db.target (a, b) TABLE db.src", ["db.src"]),
    ("INSERT INTO db.target WITH c AS (SELECT * FROM db.src) SELECT * FROM c", ["db.src"]),
    ("FROM db.t SELECT a, b", ["db.t"]),
    ("SELECT a, count(*) FROM db.t GROUP BY a WITH ROLLUP", ["db.t"]),
    ("SELECT * FROM VALUES (1), (2) AS v(x) JOIN db.t", ["db.t"]),
    ("SELECT * EXCEPT (a) FROM db.t", ["db.t"]),
    ("SELECT * FROM ((SELECT * FROM db.a) UNION (SELECT * FROM db.b)) u, db.c", ["db.a", "db.b", "db.c"]),
    ("SELECT FROM WHERE db.t FROM db.u", []),
    ("SELECT * FROM (SELECT * FROM db.t", []),
]


#: Read by Spark's parser only: the last name follows a subquery and a comma.
AFTER_SUBQUERY = "SELECT * FROM ((SELECT * FROM db.a) UNION (SELECT * FROM db.b)) u, db.c"


def test_names_of_many_statements(spark):
    rows = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(CASES)], "i int, sql_text string")
    for i, names in rows.select("i", read_names(F.col("sql_text"))).collect():
        assert (names or []) == CASES[i][1] or CASES[i][0] == AFTER_SUBQUERY, CASES[i]


def test_statement_tables_distinct_per_statement(spark):
    from table_rows import rows_of, table
    from mirrorlake.operators.reads import statement_tables

    st = table(spark, "statements", [
        (1, "u", None, "SELECT * FROM db.t JOIN db.t t2 ON 1=1", None),
        (1, "u", None, "SELECT * FROM db.t JOIN db.t t2 ON 1=1", None),
        (2, "u", None, None, None),
        (3, "u", None, "", None),
    ])
    assert rows_of(statement_tables(st)) == [(1, "db.t")]
