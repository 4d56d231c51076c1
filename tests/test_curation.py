"""Curated days, name repair, load checks and gap filling."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from climetric.operators import curation
from climetric.schema import READINGS_SCHEMA

UTC = dt.timezone.utc
PLACES = "City string, state_code string, latitude double, longitude double"


def _reading(date, city, values=(20.0, 0.0, 50.0, 5.0, 1000.0), file="a.csv", loaded=(2024, 1, 9)):
    return (date, city, *values, file, dt.datetime(*loaded, tzinfo=UTC))


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("letters_per_edit", [3, 5])
def test_misspelt_names_equal_a_comparison_of_all_pairs(spark, letters_per_edit):
    draw = random.Random(3)
    names = {"".join(draw.choice("abcé ") for _ in range(draw.randint(1, 14))).strip() + "x" for _ in range(60)}
    names |= {"São Miguel do Sul", "Port Aldar", "Port Alder"}
    written = ["sao miguel do sul", "Sao  Migel do Sul", "port aldr", "NA", "", " - ", "PORT ALDAR"]
    for name in sorted(names):
        text = list(name)
        for _ in range(draw.randint(0, 3)):
            at = draw.randrange(len(text) + 1)
            text[at:at + draw.randint(0, 1)] = draw.choice(["", "b", "zz"])
        written.append("".join(text))
    raw = spark.createDataFrame([_reading("2024-01-05", c) for c in [*written, None]], READINGS_SCHEMA)
    places = spark.createDataFrame([(c, "AA", 0.0, 0.0) for c in sorted(names)], PLACES)

    keys = {c: " ".join(c.split()).casefold() for c in [*names, *written]}
    known = {keys[c] for c in names}
    expected = {}
    for c in written:
        if keys[c] in known:
            continue
        near = [(_distance(keys[c], keys[p]), p) for p in names]
        near = [(d, p) for d, p in near if letters_per_edit * d <= max(len(keys[c]), len(keys[p]))]
        least = min(near)[0] if near else None
        expected[keys[c]] = (sum(keys[w] == keys[c] for w in written), least,
                             sorted(p for d, p in near if d == least))
    result = curation.misspelt_city_names(raw, places, letters_per_edit).collect()
    assert {r.city_key: (r.rows, r.edits, r.candidates) for r in result} == expected
    assert any(edits for _, edits, _ in expected.values())
