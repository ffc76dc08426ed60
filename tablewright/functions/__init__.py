"""Column expressions, all built from Spark's own functions (no Python UDFs)."""

from .numbers import (is_clean_money, lenient_number, normalize_cell, strict_number,
                      STRICT_DECIMAL)
from .text import as_text, clean_key, fill_default, map_codes, merge_columns, py_strip, row_json

__all__ = ["is_clean_money", "lenient_number", "normalize_cell", "strict_number", "STRICT_DECIMAL",
           "as_text", "clean_key", "fill_default", "map_codes", "merge_columns", "py_strip", "row_json"]
