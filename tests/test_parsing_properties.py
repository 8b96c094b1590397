"""Property test of the strict text-to-number rule used for extracts."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vitalframe.functions.columns import parse_flag, parse_integer, parse_number

PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def expected_number(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if not PATTERN.fullmatch(t):
        return None
    value = float(t)
    return value if abs(value) != float("inf") else None


def expected_integer(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) else None


numbers = st.floats(allow_nan=False, allow_infinity=False, min_value=-1e6, max_value=1e6)
formatted = numbers.flatmap(
    lambda x: st.sampled_from([f"{x}", f" {x:.3f} ", f"{x:.1e}", f"{x:.2f}".replace(".", ","), f"{x:.1f}?", f"{int(x)}", f"+{abs(int(x))}"])
)
junk = st.sampled_from(["", " ", "NaN", "nan", "n/a", "--", "1.2.3", "e5", ".", "+", "1e", "inf", "Infinity", "0x1A", "1_000"])
texts = st.one_of(formatted, junk, st.none(), st.text(alphabet="0123456789.eE+- ,", max_size=8))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts, min_size=150, max_size=150))
def test_parse_rules_match_plain_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = df.select("i", parse_number("s").alias("n"), parse_integer("s").alias("k"), parse_flag("s").alias("f")).collect()
    for row in got:
        text = values[row.i]
        want = expected_number(text)
        assert (row.n is None and want is None) or (want is not None and abs(row.n - want) <= 1e-9 * max(1.0, abs(want))), text
        assert row.k == expected_integer(text), text
        assert row.f == (int(want) if want in (0.0, 1.0) else None), text
