"""Hashes of words do not depend on how texts are grouped, and making them takes little memory."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from depotlens.llm import words


def test_hashing_memory_is_bounded():
    texts = pa.array([" ".join(f"word{k * i % 997}" for k in range(300)) for i in range(4000)])
    words._powers.cache_clear()
    tracemalloc.start()
    found = [block.shingles(8)[0] for block in words.blocks(texts, lower=True)]
    held = sum(f.nbytes for f in found)
    peak = tracemalloc.get_traced_memory()[1] - held
    tracemalloc.stop()
    assert peak < 80_000_000, peak
    alone = [next(words.blocks(texts[i : i + 1], lower=True)).shingles(8)[0] for i in range(0, 4000, 500)]
    together = np.concatenate(found).reshape(4000, -1)[::500]
    assert np.array_equal(together, np.stack(alone))
