"""Phrase mining against a plain count of all phrases; the texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from depotlens.llm.collocations import PhraseTrie, collocations

SCHEMA = "doc_id bigint, text string, lang string, n int, state string, word string"


def _expected(docs, min_count, top):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            w = [x for x in re.split(r"[\x20\x09]+", piece) if x]
            words[lang or "und"] += len(w)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(w[i : i + k]) for i in range(len(w) - k + 1))
    out = []
    for lang, f in counts.items():
        n, found = words[lang], []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {
            p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1)
            if j - i < len(p) and a >= f[p[i:j]]
        }
        for p, a in candidates.items():
            if p not in inside:
                score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [
            (lang, rank, phrase.decode(), -a, l, r, n, -score)
            for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1)
        ]
    return out


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(2)
    vocabulary = [f"w{k}" for k in range(12)] + ["É", "São", "\x1f", "x'y"]
    made = []
    for k in range(120):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randrange(12))) for _ in range(6)]
        parts += ["New  York\tCity hall", "new york city hall of fame"][: rng.randrange(3)]
        made.append((rng.choice([". ", ",", "\n", "\x0b", " "]).join(parts), rng.choice(["en", "fr", None])))
    long = " ".join(rng.choices(vocabulary, k=700_000))  # over the size that is handled at once
    return made + made[:5] + [(None, "en"), ("", "de"), (" . ", None), (long, "xx"), ("a a a a a a a a a a", "aa")]


@pytest.mark.parametrize("shard_states", [8_000_000, 400])
def test_phrases_match_a_plain_count(spark, docs, shard_states):
    some = [d for d in docs if d[1] != "xx"] if shard_states == 400 else docs
    rows = [(k, *d, 0, "x", "y") for k, d in enumerate(some)]
    got = collocations(spark.createDataFrame(rows, SCHEMA), 8, 60, shard_states).collect()
    assert sorted(map(tuple, got)) == sorted(_expected(some, 8, 60))


def test_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark.createDataFrame([(1, "a b", "en", 0, "", "")], SCHEMA)).count() == 0


def test_trie_holds_what_it_was_given():
    rng = np.random.default_rng(1)
    trie = PhraseTrie(500)
    pairs = np.unique(rng.integers(1, 501, 3000) ** 2 // 500 * 1000 + rng.integers(1, 501, 3000))
    pairs = pairs[pairs >= 1000]
    state, word = pairs // 1000, pairs % 1000
    slots = trie.grow(state, word)
    assert len(np.unique(slots)) == len(slots) and slots.min() > 500
    every = np.arange(1000, 501_000)
    found = trie.step(every // 1000, every % 1000)
    assert dict(zip(every[found > 0].tolist(), found[found > 0].tolist())) == dict(zip(pairs.tolist(), slots.tolist()))
