"""The observation-day parser against a plain Python statement of the rule, on
generated texts that mix valid, near-valid and junk shapes."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from climetric.functions.dates import DATE_PATTERN, parse_observation_date

_RULE = re.compile(DATE_PATTERN.replace(r"\d", "[0-9]"))


def by_the_rule(text: str | None) -> dt.date | None:
    if text is None:
        return None
    m = _RULE.match(text.strip(" \t\n\r\f\v"))
    if not m:
        return None
    year, month, day = int(m.group(1)), int(m.group(2) or 1), int(m.group(3) or 1)
    try:
        return dt.date(year, month, day) if year >= 1 else None
    except ValueError:
        return None


digits = st.text(alphabet="0123456789", min_size=0, max_size=5)
pieces = st.lists(st.one_of(digits, st.sampled_from(["-", "/", " ", "T", ":", "x", "\t", "+"])),
                  min_size=0, max_size=8)
texts = st.one_of(
    st.none(),
    pieces.map("".join),
    st.builds(lambda y, m, d, tail: f"{y}-{m}-{d}{tail}",
              st.integers(0, 9999).map(lambda y: f"{y:04d}"),
              st.integers(0, 13).map(str), st.integers(0, 32).map(str),
              st.sampled_from(["", " 10:00", "T06:30", "x", " ", "T"])),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=50, max_size=50))
def test_parser_matches_the_rule(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    got = [r[0] for r in df.select(parse_observation_date(F.col("t"))).collect()]
    assert got == [by_the_rule(t) for t in batch]
