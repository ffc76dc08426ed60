"""Labels for logged SQL statements and logged errors, as ``when`` chains."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import PY_WHITESPACE

# Statements that open or close a transaction, written with single spaces.
BEGIN = ("BEGIN", "BEGIN TRANSACTION", "BEGIN DEFERRED", "BEGIN IMMEDIATE", "BEGIN EXCLUSIVE")
COMMIT = ("COMMIT", "END", "END TRANSACTION")


def statement_label(sql: Column) -> Column:
    """fk_off, blocked, begin, rollback, commit, read or write; the first match wins."""
    flat = F.trim(F.regexp_replace(F.upper(sql), f"{PY_WHITESPACE}+", " "))
    whole = F.regexp_replace(flat, r" ?;\z", "")
    return (F.when(flat.rlike("PRAGMA FOREIGN_KEYS ?= ?(OFF|0)"), "fk_off")
            .when(flat.rlike(r"\b((ATTACH|DETACH) DATABASE|LOAD_EXTENSION)\b|PRAGMA WRITABLE_SCHEMA"), "blocked")
            .when(whole.isin(*BEGIN), "begin")
            .when(whole == "ROLLBACK", "rollback")
            .when(whole.isin(*COMMIT), "commit")
            .when(flat.rlike("^(SELECT|WITH)") | (flat.startswith("PRAGMA") & ~flat.contains("=")), "read")
            .otherwise("write"))


def error_class(error: Column) -> Column:
    """timeout, table_exists, no_such_column, wrong_value_count, parse_error or other."""
    e = F.lower(error)
    return (F.when(e.contains("interrupted") | e.contains("time limit") | e.contains("timed out"), "timeout")
            .when(e.contains("table") & e.contains("already exists"), "table_exists")
            .when(e.contains("has no column") | e.contains("no such column"), "no_such_column")
            .when((e.contains("values for") & e.contains("columns"))
                  | (e.contains("columns but") & e.contains("values were supplied")), "wrong_value_count")
            .when(e.contains("could not parse"), "parse_error")
            .otherwise("other"))
