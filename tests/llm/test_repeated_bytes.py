"""Removal of repeated byte strings against a plain search; the texts are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from depotlens.llm.repeated_bytes import remove_repeated_bytes, repeated_strings

SCHEMA = "doc_id bigint, text string, first int, least string, n int"


def _expected(text, counts, length):
    raw = (text or "").encode()
    gone = [False] * len(raw)
    for i in range(len(raw) - length + 1):
        if counts[raw[i : i + length]] > 1:
            gone[i : i + length] = [True] * length
    spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
    return bytes(b for b, g in zip(raw, gone) if not g), len(raw), sum(gone), spans


def _counts(texts, length):
    return Counter(t[i : i + length] for t in (x.encode() for x in texts if x) for i in range(len(t) - length + 1))


def _texts():
    rng = random.Random(4)

    def some(n):
        return "".join(rng.choices("abcdefgh é\n", k=n))

    passages = [some(n) for n in (30, 38, 40, 45, 90, 400)]
    made = [some(rng.randrange(200)) + rng.choice(passages)[rng.randrange(4):] + some(rng.randrange(90)) for _ in range(80)]
    made += [passages[-1] + x for x in ("", "x", some(300))] + [some(500)] * 2
    made += ["z" * 39, "z" * 40, "y" * 41, "ab" * 60, "x" * 500 + some(60), None, "", "é" * 30, some(39)]
    return made


def test_repeats_match_a_plain_search(spark):
    texts = _texts()
    rows = [(k, t, 1, "x", 2) for k, t in enumerate(texts)]
    rows += rows[-1:] + [(None, texts[0], 1, "x", 2)]
    counts = _counts([r[1] for r in rows], 40)
    got = remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA).repartition(3), 40).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted((r.doc_id, bytes(r.kept), *tuple(r)[2:]) for r in got if r.doc_id is not None) == sorted(
        (r[0], *_expected(r[1], counts, 40)) for r in rows if r[0] is not None
    )
    assert len(got) == len(rows)


def test_whole_table_with_a_very_long_text(spark, tmp_path):
    rng = random.Random(6)
    long = rng.randbytes(1_300_000).hex()
    texts = [long, "a" + long[5000:6000] + "b", long[-400:], long[:399], None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in repeated_strings(spark, str(tmp_path)).collect()}
    left = [long[:5000] + long[6000:-400], "ab", "", long[:399], ""]
    removed = [(1400, 2), (1000, 1), (400, 1), (0, 0), (0, 0)]
    assert got == {
        k: (len(t or ""), *removed[k], hashlib.sha256(left[k].encode()).hexdigest()) for k, t in enumerate(texts)
    }


def test_no_documents(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], SCHEMA)).count() == 0
