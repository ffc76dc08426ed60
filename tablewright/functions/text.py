"""Text helpers: stripping, keys, code mapping, snapshots and messages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes by default (str.isspace()), as a Java regex class.
PY_WHITESPACE = (r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                 r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
# The same characters as a plain string, for btrim.
PY_WHITESPACE_CHARS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def py_strip(c: Column | str) -> Column:
    """Remove leading and trailing white space as Python's ``str.strip()`` does."""
    return F.btrim(_col(c), F.lit(PY_WHITESPACE_CHARS))


def clean_key(c: Column | str) -> Column:
    """Trim U+0020 spaces at both ends (tabs and other white space stay); no case folding."""
    return F.trim(_col(c))


def merge_columns(*cols: Column | str, sep: str = " ") -> Column:
    """Join text columns with ``sep``; any NULL part gives NULL (unlike concat_ws)."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c))
    return F.concat(*parts)


def map_codes(c: Column | str, mapping: Mapping[object, str], default: str | None) -> Column:
    """Map codes to labels; unknown codes and NULL get ``default``."""
    kv: list[Column] = []
    for k, v in mapping.items():
        kv += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*kv), _col(c)), F.lit(default))


def fill_default(c: Column | str, value) -> Column:
    return F.coalesce(_col(c), F.lit(value))


def row_json(*cols: Column | str) -> Column:
    """Compact JSON object of the given columns, in order, with NULLs written as null."""
    return F.to_json(F.struct(*[_col(c) for c in cols]), {"ignoreNullFields": "false"})


def as_text(c: Column | str) -> Column:
    return _col(c).cast("string")
