"""Building blocks of the reference SQL (DuckDB dialect) kept beside each query.

The reference SQL states what a query returns in plain set terms; tests run
it on DuckDB over the same tables and compare.  These helpers only assemble
text: a ``WITH`` clause from named common table expressions.
"""

from __future__ import annotations


def java_split_sql(expr: str, sep_char: str) -> str:
    """SQL for splitting ``expr`` like Java's ``String.split`` on one character."""
    sep = f"chr({ord(sep_char)})"
    return (
        f"(CASE WHEN {expr} = '' THEN [''] "
        f"WHEN rtrim({expr}, {sep}) = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({expr}, {sep}), {sep}) END)"
    )


def with_ctes(*ctes: str) -> str:
    """Join ``name AS (...)`` definitions into one ``WITH`` clause, each once."""
    unique = list(dict.fromkeys(c.strip() for c in ctes))
    return "WITH " + ",\n".join(unique) + "\n"
