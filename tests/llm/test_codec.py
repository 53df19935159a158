"""Simple-8b words and word finding against plain Python."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quern.llm import arrays, simple8b

VALUES = st.one_of(st.integers(0, 1), st.integers(0, 60_000), st.integers(0, 2 ** 64 - 1))


@settings(max_examples=150, deadline=None)
@given(st.lists(VALUES, max_size=400), st.sampled_from([1, 7, 64, 1024]))
def test_values_survive_packing(values, block):
    values = np.array(values, np.uint64)
    words, offsets = simple8b.encode(values, block)
    assert (simple8b.decode(words, len(values)) == values).all()
    assert len(offsets) == -(-len(values) // block)


def test_blocks_decode_alone():
    values = np.arange(5000, dtype=np.uint64)
    words, offsets = simple8b.encode(values, 1000)
    assert (simple8b.decode(words[offsets[3]:offsets[4]], 1000) == values[3000:4000]).all()
    values[::700] = 2 ** 64 - 1 - values[::700]
    words, offsets = simple8b.encode(values, 1000)
    ends = [*offsets[1:], len(words)]
    assert [simple8b.decode(words[a:b], 1000).tolist() for a, b in zip(offsets, ends)] == values.reshape(5, 1000).tolist()


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(alphabet="ab é語 \t\n\x0b\x1c ", max_size=30), max_size=8))
def test_words_are_runs_of_other_than_ascii_space(texts):
    w = arrays.words(pa.array(texts, pa.string()))
    found = [bytes(w.data[a:b]).decode() for a, b in zip(w.starts, w.ends)]
    each = [re.findall(r"[^\x20\x09-\x0D]+", t) for t in texts]
    assert found == [x for t in each for x in t]
    assert w.counts.tolist() == [len(t) for t in each]
    assert [found.index(x) for x in found] == [arrays.word_hashes(w).tolist().index(h) for h in arrays.word_hashes(w)]
