"""Test the external suffix sort against a naive in-memory sort."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabflow.llm import induced_sort
from cabflow.llm.induced_sort import sort_suffixes
from cabflow.llm.suffix_queue import SpillConfig, SuffixQueue
from tests.llm.corpora import random_text

NO_SPILL = SpillConfig("", 1 << 20)


def assert_sorts(text: bytes, depth: int, spill_config: SpillConfig) -> None:
    batches = list(sort_suffixes(np.frombuffer(text, np.uint8), depth, spill_config))
    expected = sorted(range(len(text)), key=lambda start: text[start:], reverse=True)
    prefixes = [text[start : start + depth] for start in expected]
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert [suffix for suffixes, _ in batches for suffix in suffixes] == expected
    assert [length for _, lengths in batches for length in lengths] == expected_lcp


@settings(max_examples=200, deadline=None)
@given(
    st.text("ab", max_size=80) | st.text("abc\0", max_size=80),
    st.sampled_from([1, 3, 100]),
)
def test_sorts_short_texts_with_small_alphabets(text, depth):
    assert_sorts(text.encode(), depth, NO_SPILL)


def fibonacci_word(min_length: int) -> bytes:
    previous, word = b"a", b"ab"
    while len(word) < min_length:
        previous, word = word, word + previous
    return word


@pytest.mark.parametrize(
    "text",
    [
        b"a" * 600,
        b"a" * 300 + b"b" + b"a" * 280 + b"\0" + b"a" * 290 + b"c",
        b"ab" * 300,
        bytes(range(256)) + bytes(range(255, -1, -1)),
        fibonacci_word(2000),
        (random_text(1, 200) * 3 + random_text(2, 100) + random_text(1, 90)).encode(),
    ],
    ids=["run", "long runs", "period", "monotone", "deep recursion", "prose"],
)
def test_sorts_texts_exceeding_queue_memory(text, tmp_path, monkeypatch):
    monkeypatch.setattr(induced_sort, "_BATCH", 50)
    assert_sorts(
        text, induced_sort.MAX_DEPTH, SpillConfig(tmp_path.as_uri(), tuples=32)
    )
    assert not list(tmp_path.iterdir())


def test_full_queue_spills_to_disk_and_pops_in_order(tmp_path):
    slots = np.array(random.Random(0).sample(range(1000), 1000))
    queue = SuffixQueue(1000, SpillConfig(tmp_path.as_uri(), tuples=64))
    for batch in np.split(slots, 50):
        queue.push(batch, batch * 2, batch % 7)
    assert len(list(tmp_path.iterdir())) > 10

    popped = []
    while queue.popped < 1000:
        popped += zip(*queue.pop())
    queue.close()
    assert popped == [(slot * 2, slot % 7) for slot in range(1000)]
    assert not list(tmp_path.iterdir())
