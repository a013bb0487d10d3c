"""Token alignment and packing against plain loops over the tokenizers' own output.
All texts are made up for these tests."""

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tariffscope.llm.bin_completion import complete_bins, fewest_bins

SCHEMA = "doc_id long, text string, id string, pairs string"  # with names that the operators use inside
ODD = [None, "", " ", "  ", "a", "\n\n", "a\n", "\n\nb", "x ", " x", "Don't, \"stop\" it's.", "é, ≠x", "x y  z", "a \r\n\tb;\r", "a\x00b",
       "日本語, テキスト。", "<|endoftext|> x", "it'S,'s", "a▁b", "İstanbul, I", "q" * 300, "\x1cx\x1fy", "ﬁ,ﬂ", "a'b'c''d", "é, .̸", "the the the " * 400]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fewest_by_trial(lengths, capacity):
    """Puts each item into every bin that it fits, and into one of its own."""
    best = len(lengths)

    def place(i, bins):
        nonlocal best
        if i == len(lengths):
            best = min(best, len(bins))
        elif len(bins) < best:
            for k, used in enumerate(bins):
                if used + lengths[i] <= capacity and used not in bins[:k]:
                    place(i + 1, [*bins[:k], used + lengths[i], *bins[k + 1:]])
            place(i + 1, [*bins, lengths[i]])

    place(0, [])
    return best


def test_bins_are_as_few_as_can_be():
    rng = np.random.default_rng(11)
    for capacity in (20, 21):
        for _ in range(150):
            lengths = sorted(rng.integers(1, capacity + 1, rng.integers(1, 10)).tolist(), reverse=True)
            plan, least = complete_bins(Counter(lengths), capacity), fewest_by_trial(lengths, capacity)
            assert sum(times for times, _ in plan) == least >= fewest_bins(Counter(lengths), capacity)
            assert sum((Counter({k: n * times for k, n in f.items()}) for times, f in plan), Counter()) == Counter(lengths)
            assert all(sum(k * n for k, n in f.items()) <= capacity for _, f in plan)
    assert complete_bins({}, 10) == []
    with pytest.raises(ValueError):
        complete_bins({11: 1}, 10)
