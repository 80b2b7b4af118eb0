"""The strict number parsers agree with a plain-Python statement of the same rules on
random strings of digits, signs, dots, exponents, padding and junk."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vecframe.functions.scalar import parse_double, parse_int, parse_long, trim_control

ALPHABET = st.sampled_from(list("0123456789+-.eE xX\t?") + ["", "nan", "99999999999999999999"])
TOKENS = st.lists(ALPHABET, max_size=8).map("".join)


def expected_long(s: str, bits: int = 64):
    t = s.strip("".join(chr(c) for c in range(0x21)))
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def expected_double(s: str):
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return None
    return float(s)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(TOKENS, min_size=1, max_size=60))
def test_parsers_follow_their_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(
        "s",
        parse_long("s").alias("l"),
        parse_int("s").alias("i"),
        parse_double("s").alias("d"),
        trim_control("s").alias("t"),
    ).collect()
    for r in rows:
        assert r.l == expected_long(r.s)
        assert r.i == expected_long(r.s, 32)
        want = expected_double(r.s)
        assert (r.d is None and want is None) or r.d == want
        assert r.t == r.s.strip("".join(chr(c) for c in range(0x21)))
