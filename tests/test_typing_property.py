"""Typing and banding expressions against direct statements of their rules, on generated input.

The generated strings are made up for the test; they mix the characters dirty feed fields hold.
"""

import time

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskframe.functions.casting import INTEGER_TEXT, fails_typing, parse_int, typed_fields
from riskframe.schema import ACCOUNT_COLUMNS

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
ALPHABET = list("0123456789+-.,eE aN/?") + ["\t", "\r", "\n", "\x00", "\x1f", "\x7f", "\u0085", "\u00a0", "\uff11", "\u3000"]


def expected(text, long=False):
    """The rule: strip code points <= 32 at both ends; sign, ASCII digits, optional dot and digits."""
    if text is None:
        return None
    start, end = 0, len(text)
    while start < end and ord(text[start]) <= 32:
        start += 1
    while end > start and ord(text[end - 1]) <= 32:
        end -= 1
    body = text[start:end]
    sign = ""
    if body[:1] in ("+", "-"):
        sign, body = body[0], body[1:]
    whole, dot, fraction = body.partition(".")
    ascii_digits = set("0123456789")
    if not whole or not set(whole) <= ascii_digits:
        return None
    if dot and (not fraction or not set(fraction) <= ascii_digits):
        return None
    value = int(sign + whole)
    low, high = (LONG_MIN, LONG_MAX) if long else (INT_MIN, INT_MAX)
    return value if low <= value <= high else None


texts = st.one_of(
    st.none(),
    st.text(alphabet=ALPHABET, max_size=14),
    st.integers(min_value=-(2**64), max_value=2**64).map(str),
    st.tuples(st.sampled_from(["", " ", "\t", "+", "-", "\u00a0"]), st.integers(0, 10**12), st.sampled_from(["", ".5", ".", ".05", " \r"])).map(
        lambda t: f"{t[0]}{t[1]}{t[2]}"
    ),
)


@settings(max_examples=40, deadline=None)
@given(st.lists(texts, min_size=1, max_size=60))
def test_typing_matches_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(
        parse_int("v").alias("i"),
        parse_int("v", long=True).alias("l"),
        fails_typing("LIMIT_BAL", "v").alias("f"),
    ).collect()
    for v, row in zip(values, rows):
        assert row["i"] == expected(v), v
        assert row["l"] == expected(v, long=True), v
        blank = v is None or expected_blank(v)
        assert row["f"] == (not blank and expected(v) is None), v


def expected_blank(text):
    return all(ord(ch) <= 32 for ch in text)


def band_rule(limit):
    """Warehouse rule: bounds tested in turn; null and everything above fall through to High."""
    if limit is not None and limit <= 50000:
        return "Low"
    if limit is not None and limit <= 200000:
        return "Medium"
    return "High"


def interval_rule(limit):
    """Interval rule: (0, 50000], (50000, 200000], (200000, inf); null outside."""
    if limit is None or limit <= 0:
        return None
    return "Low" if limit <= 50000 else "Medium" if limit <= 200000 else "High"


limits = st.one_of(
    st.none(),
    st.sampled_from([-1, 0, 1, 49999, 50000, 50001, 199999, 200000, 200001, 1500000]),
    st.integers(min_value=-(2**31), max_value=2**31 - 1),
)


@settings(max_examples=30, deadline=None)
@given(st.lists(limits, min_size=1, max_size=60))
def test_limit_bands_match_their_rules(spark, values):
    from riskframe.functions.bands import limit_category, limit_category_cut

    df = spark.createDataFrame([(v,) for v in values], "v int")
    rows = df.select(limit_category("v").alias("a"), limit_category_cut("v").alias("b")).collect()
    assert [r["a"] for r in rows] == [band_rule(v) for v in values]
    assert [r["b"] for r in rows] == [interval_rule(v) for v in values]


def test_plain_digits_are_typed_faster_than_by_the_expression_alone(spark):
    numbers = F.pmod(F.xxhash64("id"), F.lit(100_000)).cast("string")
    lines = spark.range(0, 100_000, 1, 4).select(*[numbers.alias(c) for c in ACCOUNT_COLUMNS]).cache()
    lines.count()
    by_expression = [F.regexp_extract(c, INTEGER_TEXT, 1).try_cast("int").alias(c) for c in ACCOUNT_COLUMNS]

    def seconds(columns):
        best = float("inf")
        for _ in range(3):
            begun = time.perf_counter()
            lines.select(*columns).write.format("noop").mode("overwrite").save()
            best = min(best, time.perf_counter() - begun)
        return best

    try:
        assert seconds(typed_fields()) < 0.75 * seconds(by_expression)
    finally:
        lines.unpersist()
