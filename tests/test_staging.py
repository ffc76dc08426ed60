import pytest

from .oracle import same_rows


def test_strict_grammar(spark):
    from tablewright.functions import strict_number
    raw = ["12.5", " $ 12.5 ", "$12", "1,200", "1_000", "nan", "inf", "12.5d", "0x1p3", "", None, "1e3",
           ".5", "-.5e-2", "1e999", "5.", "\t7 "]
    df = spark.createDataFrame([(r,) for r in raw], "c string")
    got = [r[0] for r in df.select(strict_number("c")).collect()]
    assert got == [12.5, 12.5, 12.0, None, None, None, None, None, None, None, None, 1000.0, 0.5, -0.005,
                   None, 5.0, 7.0]
