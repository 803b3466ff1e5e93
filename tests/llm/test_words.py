"""Slices of texts stay small, whatever the size of the batch."""

from __future__ import annotations

import pyarrow as pa

from examlake.llm.words import text_slices


def test_slices_are_small_and_hold_every_text():
    texts = ["some words " * 1000] * 100
    found = list(text_slices(pa.array(texts)))
    assert sum(s.n_texts for s in found) == 100 and sum(len(s.start) for s in found) == 200_000
    assert max(s.data.nbytes for s in found) <= 300_000
