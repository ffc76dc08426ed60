"""Text exports come back unchanged; what does not fit the schema is kept line by line."""

import os

import pytest

from tablewright import spec as S
from tablewright.plans.legacy_exports import load_exports
from tablewright.sources.lines import read_csv, read_json_lines
from tablewright.sources.publish import published

ITEMS = S.table("items", "id bigint, name string, price double")


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)
    return path


def test_json_lines(spark, scratch_dir):
    # Broken lines made up for the test: cut off, wrong types, missing columns, no object.
    bad = ['{"id":1,"name":', '{"id":"x","name":"a","price":1.0}', '{"id":1.5,"name":"a","price":1.0}', '{"id":1}', "[1]", "", "null", "text"]
    good = ['{"id":1,"name":"a \\n\\"b\\" é\\u2028","price":1}', '{"price":null,"name":"","id":2}', '{"id":null,"name":null,"price":2.5,"more":1}']
    path = _write(scratch_dir, "items.json", "\n".join([*bad, *good]))
    rows = [tuple(r) for r in read_json_lines(spark, path, ITEMS).collect()]
    assert rows == [*[(None, None, None, b) for b in bad], (1, 'a \n"b" é ', 1.0, None), (2, "", None, None), (None, None, 2.5, None)]


def test_csv(spark, scratch_dir):
    path = _write(scratch_dir, "items.csv", 'id,name,price\n1,"a, ""b""",1.5\n2,"",\n,,3\nx,y,1\n3,short\n4,long,1,2\n')
    rows = [tuple(r) for r in read_csv(spark, path, ITEMS).collect()]
    assert rows[:3] == [(1, 'a, "b"', 1.5, None), (2, "", None, None), (None, None, 3.0, None)]
    assert rows[3:] == [(None, None, None, line) for line in ("x,y,1", "3,short", "4,long,1,2")]


@pytest.mark.parametrize("times", [1, 2])
def test_loads_at_the_same_time_keep_all_lines(spark, scratch_dir, times):
    exports = {}
    for n in range(4):
        lines = ['{"id":%d,"customer_id":1,"product_code":"p","total_amount":"$1","order_status":" Open","order_date":null}' % (10 * n + i) for i in range(5)]
        exports[f"part {n}"] = _write(scratch_dir, f"{n}.json", "\n".join([*lines, '{"id":%d,' % n]) + "\n")
    for _ in range(times):
        rows = load_exports(spark, exports, f"{scratch_dir}/tables").collect()
    assert sorted(r["id"] for r in rows if r["bad_line"] is None) == sorted(10 * n + i for n in range(4) for i in range(5))
    assert sorted(r["bad_line"] for r in rows if r["bad_line"]) == ['{"id":%d,' % n for n in range(4)]
    assert sorted(published(spark, f"{scratch_dir}/tables").loads) == sorted(exports)
