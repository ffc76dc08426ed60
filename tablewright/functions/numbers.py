"""Three number grammars met in migrated data.

* ``lenient_number``: the old system's lenient cast -- drop '$' and ',', skip leading
  spaces, read the longest leading decimal number, 0 when there is none.
* ``strict_number``: a feed value is a number only if the whole (cleaned) text is a
  finite decimal number; everything else is NULL, to be quarantined.
* ``normalize_cell``: the comparison form used when matching rows without keys.

All three are a regex guard plus ``try_cast`` so that Spark's own, wider cast grammar
(which accepts ``1d``, ``0x1p3``, ``nan``) never decides validity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import py_strip

# Decimal number: optional sign, digits with optional fraction or a fraction alone,
# optional exponent.
DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
STRICT_DECIMAL = rf"^{DECIMAL}\z"
_LEADING_DECIMAL = f"^ *({DECIMAL})"
# What Python's float() reads after stripping: digits may be grouped by single
# underscores, and nan / inf / infinity are accepted in any case.
_DIGITS = r"[0-9](?:_?[0-9])*"
_PY_FLOAT = (rf"^[+-]?(?:(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
             r"|(?i:nan|inf|infinity))$")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_number(c: Column | str) -> Column:
    """Lenient money cast to double: '$1,234.56' -> 1234.56, '12.5USD' -> 12.5, 'N/A' -> 0."""
    c = _col(c)
    cleaned = F.translate(c, "$,", "")
    prefix = F.regexp_extract(cleaned, _LEADING_DECIMAL, 1)
    return (F.when(c.isNull(), F.lit(None).cast("double"))
            .when(prefix == "", F.lit(0.0))
            .otherwise(prefix.try_cast(T.DoubleType())))


def is_clean_money(c: Column | str) -> Column:
    """True when, without '$', ',' and outer spaces, the whole text is a decimal number."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.trim(F.translate(c, "$,", "")).rlike(STRICT_DECIMAL))


def strict_number(c: Column | str, strip_chars: str = "$") -> Column:
    """Parse a finite decimal number after removing ``strip_chars`` and outer white space.

    Anything else -- commas, underscores, nan, inf, hexadecimal, type suffixes, empty
    text, overflow to infinity -- gives NULL.
    """
    c = _col(c)
    text = py_strip(F.translate(c, strip_chars, "") if strip_chars else c)
    value = text.try_cast(T.DoubleType())
    finite = (F.abs(value) < F.lit(float("inf")))
    return F.when(text.rlike(STRICT_DECIMAL) & finite, value)


#: From here on doubles are spaced wider than one, so that they can't tell whole numbers apart.
_COARSE_DOUBLES = float(2 ** 53)


def normalize_cell(c: Column | str, dtype: T.DataType) -> Column:
    """Comparison form of a cell: struct(num double, exact decimal(38, 7), txt string).

    NULL becomes the empty text; a value readable as a number becomes that number;
    anything else becomes its text with outer white space removed.  Numbers that a double
    can't hold to the digit are in ``exact`` too, as far as 31 digits before the point.
    """
    c = _col(c)
    exact_type = T.DecimalType(38, 7)
    if isinstance(dtype, T.BooleanType):
        num = F.when(c.isNotNull(), c.cast("int").cast("double"))
        exact, txt = F.lit(None), F.when(c.isNull(), F.lit(""))
    elif isinstance(dtype, T.NumericType):
        num = c.cast("double")
        # A double below 2^63 is a whole number here, which a long holds; its text may be shortened.
        whole = F.when(F.abs(num) < float(2 ** 63), c.try_cast(T.LongType()).try_cast(exact_type))
        exact = F.coalesce(whole, c.try_cast(exact_type)) if isinstance(dtype, (T.DoubleType, T.FloatType)) else c.try_cast(exact_type)
        txt = F.when(c.isNull(), F.lit(""))
    else:
        text = py_strip(c.cast("string"))
        numeric = text.rlike(_PY_FLOAT)
        digits = F.regexp_replace(text, "_", "")
        num = F.when(numeric, digits.try_cast(T.DoubleType()))
        exact, txt = digits.try_cast(exact_type), F.when(c.isNull(), F.lit("")).when(~numeric, text)
    return F.struct(num.alias("num"), F.when(F.abs(num) >= _COARSE_DOUBLES, exact).cast(exact_type).alias("exact"), txt.alias("txt"))
