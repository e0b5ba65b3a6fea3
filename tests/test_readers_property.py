"""The lenient number and month readers against a plain-Python statement of the same rules."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from lienspark.functions import read_double, read_int, year_from_month

NUMBER = re.compile(r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$")

text = st.lists(st.sampled_from(list("0123456789+-.eE ,xU\t")), max_size=9).map("".join)
values = st.lists(st.one_of(st.none(), text, st.sampled_from(["2147483647", "2147483648", "-2147483648.9",
                                                              "1e400", "80.5", "03"])),
                  min_size=1, max_size=60)


def expected_int(v):
    if v is None:
        return None
    m = NUMBER.match(v)
    if not m:
        return None
    d = float(m.group(1))
    if math.isinf(d) or not (-2147483649 < d < 2147483648):
        return None
    return int(d)


def expected_double(v):
    if v is None:
        return None
    m = NUMBER.match(v)
    if not m:
        return None
    d = float(m.group(1))
    return None if math.isinf(d) else d


@settings(max_examples=25, deadline=None)
@given(values)
def test_number_readers(spark, rows):
    df = spark.createDataFrame([(v,) for v in rows], "v string")
    got = df.select(read_int("v").alias("i"), read_double("v").alias("d")).collect()
    assert [r.i for r in got] == [expected_int(v) for v in rows]
    assert [r.d for r in got] == [expected_double(v) for v in rows]


months = st.lists(st.one_of(st.none(), st.from_regex(r"\A[0-9/ ]{0,8}\Z", fullmatch=True),
                            st.builds(lambda m, y: f"{m:02d}/{y}", st.integers(0, 14), st.integers(1990, 2020)),
                            st.builds(lambda m, y: f"{y}{m:02d}", st.integers(0, 14), st.integers(1990, 2020))),
                  min_size=1, max_size=60)


def expected_year(v, fmt):
    if v is None:
        return None
    pattern = r"^(0[1-9]|1[0-2])/([0-9]{4})$" if fmt == "MM/yyyy" else r"^([0-9]{4})(0[1-9]|1[0-2])$"
    m = re.match(pattern, v)
    if not m or v.endswith("\n"):
        return None
    return int(m.group(2) if fmt == "MM/yyyy" else m.group(1))


@settings(max_examples=25, deadline=None)
@given(months)
def test_month_readers(spark, rows):
    df = spark.createDataFrame([(v,) for v in rows], "v string")
    got = df.select(year_from_month("v", "MM/yyyy").alias("a"), year_from_month("v", "yyyyMM").alias("b")).collect()
    assert [r.a for r in got] == [expected_year(v, "MM/yyyy") for v in rows]
    assert [r.b for r in got] == [expected_year(v, "yyyyMM") for v in rows]
