"""Fragments of reference SQL (DuckDB dialect) shared by the query checks.

They restate, in plain SQL over the raw tables, the rules the Spark jobs
implement, so each query can be compared with an independent formulation.
"""

from __future__ import annotations

# One row per delivery id: copies of a delivery are equal in every column.
DISTINCT_ARTICLES = "SELECT DISTINCT * FROM articles"

DATE_SHAPE = "[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"


def parsed(col: str = "date") -> str:
    """Strict parse of the two accepted date formats, NULL otherwise."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '{DATE_SHAPE}') THEN "
        f"coalesce(try_strptime({col}, '%Y-%m-%d %H:%M:%S'), try_strptime({col}, '%Y-%m-%d')) END)"
    )


def clean(col: str) -> str:
    """The text normalisation: first line, lower case, apostrophes, non-word characters, digits, spaces."""
    x = f"coalesce({col}, '')"
    x = f"regexp_replace({x}, '^[^\\n]*\\n', '')"
    x = f"lower({x})"
    x = f"regexp_replace({x}, '[‘’`]', '''', 'g')"
    x = f"regexp_replace({x}, '[^\\p{{L}}\\p{{N}}_'']', ' ', 'g')"
    x = f"regexp_replace({x}, '\\p{{Nd}}+', ' ', 'g')"
    x = f"trim(regexp_replace({x}, ' +', ' ', 'g'))"
    return x


def word_count(clean_expr: str) -> str:
    return f"(CASE WHEN {clean_expr} = '' THEN 0 ELSE len(string_split({clean_expr}, ' ')) END)"
