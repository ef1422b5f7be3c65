"""Names of the tables and views that logged SQL statements read, as a column expression.

For a whole query log: four passes of regular expressions inside the JVM, without Python workers.
Comments and literals go first.  Then the names after FROM, JOIN and the commas of a FROM list are
taken, and those that the statement's own WITH clause defines are left out.  A single statement that is
about to run is read by Spark's parser instead (:mod:`mirrorlake.plans.statements`).

Text with open quotes or brackets, or without a name after FROM, gives no names.  One form is not
seen: a name that follows a subquery and a comma in a FROM list.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_PART = r"(?:`(?:[^`]|``)+`|\w+)"
_NAME = rf"{_PART}(?:\s*\.\s*{_PART})*"
_CLAUSES = r"(?:WHERE|GROUP|HAVING|ORDER|LIMIT|UNION|INTERSECT|EXCEPT|SELECT|WITH|VALUES|LATERAL|TABLE|ON|USING)\b"
#: Quoted names are kept, comments and literals are not.
_UNREAD = (r"(?s)(`(?:[^`]|``)*`)|--[^\n]*|/\*.*?\*/|\b[rR]'[^']*'|\b[rR]\"[^\"]*\"|'(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\"")
#: FROM as part of an operator or inside of a function's arguments.
_OTHER_FROM = r"(?i)\bDISTINCT\s+FROM\b|\b(?:extract|trim|substring|substr|overlay)\s*\((?:[^()]|\([^()]*\))*\)"
#: A name after FROM or JOIN, after TABLE where a query begins, or after the comma that follows another name of the list.
_RELATION = (rf"(?i)(?:\b(?:FROM|JOIN|TABLE(?<=(?:\A|ALL|DISTINCT|UNION|EXCEPT|INTERSECT|MINUS|\))\s{{0,9}}TABLE))\s+|"
             rf"\G(?<!\A)(?:\s+(?:AS\s+)?{_PART})?\s*,\s*)\(*\s*(?!{_CLAUSES})({_NAME})(?!\s*\(|\w|\s*\.)")
#: What a WITH clause names, and a name whose definition reads another table of that name.
_DEFINED = rf"(?i)(?:\bWITH(?:\s+RECURSIVE)?|\)\s*,)\s*({_PART})\s*(?:\([^()]*\)\s*)?AS\s*\("
_READS_ITSELF = rf"(?i)(?<!RECURSIVE\s{{1,9}})\b({_PART})\s+AS\s*\([^()]*\b(?:FROM|JOIN)\s+\1(?!\s*[.\w`])"


def read_names(sql_text: Column) -> Column:
    """Distinct names that ``sql_text`` reads, parts joined by '.', without backticks, case as written."""
    text = F.regexp_replace(F.regexp_replace(sql_text, _UNREAD, "$1 "), _OTHER_FROM, " ")
    return F.get(F.transform(F.array(text), _names), F.lit(0))  # a lambda, so that the text is cleaned once


def _names(text: Column) -> Column:
    brackets = lambda one: F.size(F.split(text, one))
    broken = (text.contains("'") | text.contains('"') | (brackets(r"\(") != brackets(r"\)"))
              | text.rlike(r"(?i)\bFROM\s+(?:WHERE|GROUP|HAVING|ORDER|LIMIT|UNION|FROM)\b"))
    bare = lambda names: F.transform(names, lambda n: F.regexp_replace(n, r"`|(?<=[\w`])\s+(?=\.)|(?<=\.)\s+", ""))
    found = bare(F.regexp_extract_all(text, F.lit(_RELATION), F.lit(1)))
    lower = lambda pattern: F.transform(bare(F.regexp_extract_all(text, F.lit(pattern), F.lit(1))), F.lower)
    defined = lambda: F.array_except(lower(_DEFINED), lower(_READS_ITSELF))
    named = F.when(text.rlike(r"(?i)\bWITH\b"), F.array_except(found, F.filter(found, lambda n: F.array_contains(defined(), F.lower(n))))).otherwise(found)
    return F.when(broken, F.array().cast("array<string>")).otherwise(F.array_distinct(named))
