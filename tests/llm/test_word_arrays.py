import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from climetric.llm import elias_fano
from climetric.llm.word_arrays import runs, words_of


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab é\n\t \x0b中", max_size=20)), max_size=8))
def test_words_equal_the_pattern(texts):
    found = words_of(pa.array(texts, pa.string()))
    words = [bytes(found.data[a:b]).decode() for a, b in zip(found.starts, found.ends)]
    expected = [re.findall(r"[^\x20\x09-\x0D]+", x or "") for x in texts]
    assert words == [y for x in expected for y in x]
    assert found.counts.tolist() == [len(x) for x in expected]
    hashes = dict(zip(words, found.hashes().tolist()))
    assert len(set(hashes.values())) == len(hashes)
    values, begins = runs(found.hashes(), found.first, 2)
    assert len(begins) == sum(max(0, len(x) - 1) for x in expected)
    assert len(set(values.tolist())) == len({y for x in expected for y in zip(x, x[1:])})


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 2**45), max_size=700))
def test_elias_fano_gives_back_every_value(values):
    values = sorted(values)
    found = elias_fano.Sequence(elias_fano.encode(np.array(values, np.uint64)))
    assert found.to_numpy().tolist() == values
    assert [found[i] for i in range(0, len(values), 37)] == values[::37]
