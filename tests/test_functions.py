"""Text cleaning and number parsing against plain-Python versions of the same rules."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from epiframe.functions.text import WHITE_SPACE_CHARS, clean_text, parse_decimal, parse_grouped_number

DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")

# Made-up field values: plain numbers, numbers padded with Unicode spaces, and
# text that a bare cast to double would accept or mangle.
SAMPLES = [
    None, "", "NA", "12", "  12 ", " 12　", "\t-3.5\n", "+7", "1e3", "1.5E-2", "1.", ".5",
    "Infinity", "NaN", "1d", "0x10", "1,000", "1 000", "12abc", "--1", " ", "007", "99999999999999999999",
    "Fulton ", " South Korea", "Georgia",
]


def expected_clean(s):
    if s is None:
        return None
    t = s.strip(WHITE_SPACE_CHARS)
    return t or None


def expected_decimal(s):
    t = expected_clean(s)
    if t is None or not DECIMAL.fullmatch(t):
        return None
    return float(t)


def test_clean_text_and_decimal_match_brute_force(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(SAMPLES)], "i int, s string")
    rows = df.select("i", clean_text("s").alias("c"), parse_decimal("s").alias("d")).orderBy("i").collect()
    for r in rows:
        s = SAMPLES[r["i"]]
        assert r["c"] == expected_clean(s), s
        assert r["d"] == expected_decimal(s), s


def test_grouped_numbers(spark):
    df = spark.createDataFrame([("1,234,567",), ("12",), ("n/a",), (" 3,000 ",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_grouped_number(F.col("s"))).collect()]
    assert got == [1234567.0, 12.0, None, 3000.0, None]
