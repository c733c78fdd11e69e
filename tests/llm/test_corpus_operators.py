"""Every corpus operator on small texts made up for the test, compared with a plain version of its rule."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from array import array
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from depotlens.llm import (
    decontamination, exact_dedup, language, line_dedup, packing, quality, secret_scan,
    shingle_join, substring_dedup, toxicity,
)
from depotlens.sources.sinks import new_location

SPACE = re.compile(r"[\x20\x09-\x0D]+")
# Extra columns carry names that the operators use themselves.
SCHEMA = "doc_id bigint, text string, digest string, version int, row int, score double"


def words(text: str | None) -> list[str]:
    return [w for w in SPACE.split(text or "") if w]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(3)
    vocabulary = [f"wörd{k}" for k in range(300)]
    long = [" ".join(rng.choices(vocabulary, k=400)) for _ in range(12)]
    made = [f"Shared Line\n{t}\n  shared LINE \t" for t in long]
    made += [t.replace("wörd7 ", "other ") for t in long[:6]] + long[:3] + long[:3]
    made += [" ".join(long[0].split()[50:160] + ["end"] * 80), "a b c", "A  b\tc", "one", None, "", "\n", " \x1f ", None]
    # Made-up credentials.
    made += ["é token = 'abcdefgh12' AKIA" + "Z9" * 8 + "\npassword:short " + "0f" * 20, 'API_KEY="' + "x" * 9]
    return [(k * 3 % 101, t) for k, t in enumerate(made)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", 1, 2, 0.5) for i, t in texts]
    return spark.createDataFrame(rows + rows[-3:], SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies_keep_the_largest_id_and_the_index_remembers(spark, docs, texts, none):
    index = exact_dedup.new_index(spark)
    got = {r.doc_id: r for r in exact_dedup.deduplicate(docs, index).collect()}
    last = defaultdict(int)
    for i, t in texts:
        last[t or ""] = max(last[t or ""], i)
    assert {i: r.keep_id for i, r in got.items()} == {i: last[t or ""] for i, t in texts}
    assert all(got[i].text_sha256 == hashlib.sha256((t or "").encode()).hexdigest() for i, t in texts)
    again = spark.createDataFrame([(1000, texts[0][1]), (1001, "new")], "doc_id bigint, text string")
    kept = {r.doc_id: r.kept for r in exact_dedup.deduplicate(again, index).collect()}
    assert kept == {1000: False, 1001: True}
    assert exact_dedup.deduplicate(none, index).count() == 0
    rows = exact_dedup.distinct_texts(docs, exact_dedup.new_index(spark))
    assert rows.columns == docs.columns and rows.count() == len(last)


def test_frequent_lines_go_from_every_document(spark, docs, texts, none):
    runs = line_dedup.LineRuns(spark, "test_runs", new_location(spark, "runs"), min_docs=10, fanout=2)
    for part in docs.randomSplit([1.0, 1.0, 1.0], 1):
        runs.add(part)
    got = {r.doc_id: r for r in line_dedup.drop_lines(docs, runs.frequent()).collect()}
    for i, t in texts:
        lines = (t or "").split("\n")
        left = [x for x in lines if x.strip(" \t\n\v\f\r").lower() != "shared line"]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == ("\n".join(left), len(lines), len(lines) - len(left))
    assert line_dedup.drop_lines(none, runs.frequent()).count() == 0


def test_line_runs_of_a_table_in_one_file_are_merged(spark, docs, texts, tmp_path):
    docs.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    before = {t.name for t in spark.catalog.listTables()}
    got = line_dedup.repeated_lines(spark, str(tmp_path)).collect()
    made = {t.name for t in spark.catalog.listTables()} - before
    assert any("_l1_" in name for name in made)
    dropped = {r.doc_id: r.n_dropped for r in got}
    assert dropped == {i: (t or "").lower().count("shared line") for i, t in texts}


def test_repeated_passages_go_from_later_documents(docs, texts, none):
    first = {}
    for i, t in sorted(texts):
        for k in range(len(words(t)) - 49):
            first.setdefault(tuple(words(t)[k : k + 50]), i)
    got = {r.doc_id: r for r in substring_dedup.remove_repeats(docs).collect()}
    for i, t in texts:
        w = words(t)
        gone = {j for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < i for j in range(k, k + 50)}
        left = " ".join(x for j, x in enumerate(w) if j not in gone)
        assert (got[i].text, got[i].n_words, got[i].n_removed) == (left, len(w), len(gone))
    assert any(r.n_removed for r in got.values())
    assert substring_dedup.remove_repeats(none).count() == 0


def test_near_duplicates_match_all_pairs(docs, texts, none):
    sets = {}
    for i, t in texts:
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    name = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and name[a] != name[b]:
                    name[a] = name[b] = min(name[a], name[b])
                    changed = True
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), name[i]) for i in sets}
    assert shingle_join.near_duplicates(none).count() == 0


def test_secrets_are_found_once_and_only_unseen_texts_are_scanned(spark, docs, texts, none):
    ledger = new_location(spark, "ledger")
    kinds = {r.kind: (re.compile(r.pattern), r.group, r.min_chars) for r in secret_scan.RULES}
    expected = {
        i: sorted(
            (m.start(), rank, m.end(), kind)
            for rank, (kind, (pattern, group, least)) in enumerate(kinds.items())
            for m in pattern.finditer(t or "")
            if len(m[group]) >= least
        )
        for i, t in texts
    }
    for _ in range(2):
        got = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.scan(docs, ledger).collect()}
        assert got == expected
    pairs = spark.read.parquet(ledger)
    assert pairs.count() == pairs.select("blob", "rule", "version").distinct().count()
    assert sum(map(len, expected.values())) == 4
    assert secret_scan.scan(none, ledger).count() == 0


def test_packing_is_an_exact_round_trip(docs, texts, none):
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    coder = Tokenizer.from_file(path)
    pieces = packing.pack(docs, path, 256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append((p.start, p.length, p.ids_crc32))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    # Rows that repeat a document may be cut differently; each covers every token once.
    rows = Counter(r.doc_id for r in docs.select("doc_id").collect())
    for i, t in texts:
        ids = [*coder.encode(t or "", add_special_tokens=False).ids, packing.END_ID]
        covered = [0] * len(ids)
        for start, length, crc in by_doc[i]:
            part = ids[start : start + length]
            assert len(part) == length > 0 and zlib.crc32(array("I", part).tobytes()) == crc
            for at in range(start, start + length):
                covered[at] += 1
        assert covered == [rows[i]] * len(ids)
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256 and at & (at - 1) == 0
    assert packing.pack(none, path).count() == 0


def test_words_are_tokenised_once_while_they_recur(monkeypatch):
    monkeypatch.setattr(packing, "WORDS_KEPT", 40)
    tokens, learnt = packing.WordTokens(packing.default_tokenizer()), Counter()
    learn = tokens._learn
    monkeypatch.setattr(tokens, "_learn", lambda words: (learnt.update(words), learn(words)))
    texts = [
        f"Often, often again! {' '.join(f'w{i}{c} Été{c}' for c in 'abcdef')} <|ENDOFTEXT|> A\x0b\n b<|endoftext|> "
        for i in range(30)
    ]
    for text in [*texts, "", " \t"]:
        ids = tokens.tokenizer.encode(text, add_special_tokens=False).ids
        assert tokens.encode(pa.array([text, "", text])) == [array("I", ids).tobytes(), b"", array("I", ids).tobytes()]
    # More words have come than are kept, and those in every text were never forgotten.
    assert len(learnt) > 180 and learnt[b"often"] == learnt[b"again"] == 1
    assert len(tokens.known) + len(tokens.older) < 80


def test_packing_keeps_short_documents_whole():
    rng, packer = random.Random(7), packing.Packer(2048)
    lengths = [min(int(rng.lognormvariate(5.6, 1.2)) + 1, 40_000) for _ in range(20_000)]
    for i, length in enumerate(lengths):
        packer.add(i, bytes(4 * length))
    packer.finish()
    pieces, used = Counter(), Counter()
    for doc_id, _, length, _, _, sequence, _ in packer.rows:
        pieces[doc_id] += 1
        used[sequence] += length
    assert sum(used.values()) == sum(lengths)
    short = [i for i, length in enumerate(lengths) if length <= 2048]
    assert sum(pieces[i] > 1 for i in short) < 0.03 * len(short)
    assert all(2040 <= n <= 2048 or n & (n - 1) == 0 for n in used.values())


def test_leaks_are_found_with_other_numbers_and_names(spark, none):
    # Made-up benchmark questions.
    asked = "A farmer named Alice has 12 apples and gives 5 apples to her friend before the market opens at 9 hours sharp."
    items = spark.createDataFrame([(1, asked), (2, None), (3, "")], "item_id bigint, text string")
    filler = "nothing of interest stands in this sentence at all "
    rows = [
        (1, filler + asked + " " + filler),
        (2, filler + asked.replace("Alice", "Robert").replace("12", "31").replace("5", "7")),
        (3, filler * 5), (4, None), (5, ""), (6, "A farmer named Alice has 12 apples."),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {(r.doc_id, r.item_id): r.same_values for r in decontamination.find_leaks(docs, items).collect()}
    assert got == {(1, 1): True, (2, 1): False}
    assert decontamination.find_leaks(none, items).count() == 0
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_leaks_are_found_whatever_the_new_values_are(spark):
    # Made-up benchmark questions.
    asked = "A farmer named Alice has 12 apples and gives 5 apples to her friend before the market opens at 9 hours sharp."
    twice = "Each of 4 boxes holds 4 red pens, so how many pens are there in all of them together?"
    items = spark.createDataFrame([(1, asked), (2, twice)], "item_id bigint, text string")
    rows = [
        (1, asked.replace("12", "31").replace("5", "9")),
        (2, asked.replace("12", "7").replace("5", "7")),
        (3, twice.replace("4 boxes", "6 boxes").replace("4 red", "8 red")),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {(r.doc_id, r.item_id): r.same_values for r in decontamination.find_leaks(docs, items).collect()}
    assert got == {(1, 1): False, (2, 1): False, (3, 2): False}


def test_leaks_are_found_in_any_letter_case(spark):
    # Made-up benchmark questions.
    accents = "Über die große Straße läuft früh am Morgen ein müder Bär und sucht süße Äpfel für den Winter"
    names = "On the trip Alice met Robert and Carol while David saw Emma with Frank near Georgetown before Helen left"
    items = spark.createDataFrame([(1, accents), (2, names)], "item_id bigint, text string")
    rows = [(1, accents.upper()), (2, accents.lower()), (3, names.upper()), (4, names.lower())]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {(r.doc_id, r.item_id): r.same_values for r in decontamination.find_leaks(docs, items).collect()}
    assert got == {(1, 1): True, (2, 1): True, (3, 2): True, (4, 2): True}


def test_short_items_and_items_of_numbers_are_found_within_documents(spark):
    # Made-up benchmark questions.
    few, legs = "What is 12 + 30?", "How many legs do 5 cats have?"
    sums = "12 + 30 + 41 + 7 + 19 + 23 + 88 + 54 + 61 = ?"
    items = spark.createDataFrame([(1, few), (2, legs), (3, sums)], "item_id bigint, text string")
    filler = " nothing of interest stands in this sentence at all "
    rows = [
        (1, few), (2, filler + few + filler), (3, few.replace("12", "13")),
        (4, filler + legs + filler), (5, filler + legs.replace("5", "8") + filler),
        (6, filler + sums + filler), (7, "1 + 3 + 4 + 9 + 2 + 6 + 8 + 5 + 10 = ?"), (8, "What is"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {(r.doc_id, r.item_id): r.same_values for r in decontamination.find_leaks(docs, items).collect()}
    assert got == {(1, 1): True, (2, 1): True, (4, 2): True, (5, 2): False, (6, 3): True}


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts in two invented languages; some hold invented insults, some are junk."""
    rng = random.Random(5)
    speech = {"aa": ["lo", "mi", "ra", "ten", "su"], "bb": ["grk", "shu", "voz", "pek", "dni"]}
    rows, labels = [], []
    for i in range(600):
        lang = rng.choice(sorted(speech))
        text = ["".join(rng.choices(speech[lang], k=rng.randint(1, 4))) for _ in range(80)]
        toxic, bad = i % 5 == 0, i % 7 == 0
        if toxic:
            for at in rng.sample(range(80), 6):
                text[at] = rng.choice(["fnordly", "fnordish", "blarghoid", "blarghest"])
        if bad:
            text = [f"{w.upper()}!!" for w in text]
        rows.append((i, " ".join(text), lang))
        labels.append((i, int(not bad), int(toxic)))
    rows += [(600, None, None), (601, "", None), (602, "123 !", "aa")]
    return (
        spark.createDataFrame(rows, "doc_id bigint, text string, lang string").repartition(3, "doc_id"),
        spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"),
    )


def test_classifiers_on_held_out_texts(labelled, none):
    docs, labels = labelled
    known, truth = labels.where("doc_id % 4 > 0"), {r.doc_id: r for r in labels.where("doc_id % 4 = 0").collect()}

    toxic = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.fit(docs, known)).collect()}
    assert len(toxic) == 603 and toxic[600] == toxic[601] < 0.5
    assert sum((toxic[i] >= 0.5) == bool(r.toxic) for i, r in truth.items()) >= 0.95 * len(truth)

    model = quality.fit(docs, known)
    good = {r.doc_id: r.quality_score for r in quality.score(docs, model).collect()}
    assert len(good) == 603 and all(0 <= s <= 1 for s in good.values())
    assert sum((good[i] >= 0.5) == bool(r.quality) for i, r in truth.items()) >= 0.95 * len(truth)
    assert quality.score(none, model).columns == [*none.columns, "quality_score"]

    trees = language.fit(docs.where("doc_id % 4 > 0"))
    told = {r.doc_id: r.lang_pred for r in language.identify(docs, trees).collect()}
    assert {told[i] for i in (600, 601, 602)} == {language.UNKNOWN}
    real = {r.doc_id: r.lang for r in docs.where("doc_id % 4 = 0 and doc_id < 600").collect()}
    assert sum(told[i] == lang for i, lang in real.items()) >= 0.99 * len(real)


def test_classifiers_without_anything_to_learn_from(labelled, none):
    docs, labels = labelled
    assert toxicity.score(docs, toxicity.fit(docs, labels.limit(0))).where("score >= 0.5").count() == 0
    assert quality.score(docs, quality.fit(docs, labels.limit(0))).where("quality_score < 0.5").count() == 0
    assert {r.lang_pred for r in language.identify(docs, language.fit(docs.limit(0))).collect()} == {"und"}


def test_code_lengths_follow_the_counts(spark):
    """One word, one language: after each context one byte was seen, so half its probability is kept for escapes."""
    import numpy as np
    import pyarrow as pa

    from depotlens.llm.words import blocks

    docs = spark.createDataFrame([(1, "ab", "aa")], "doc_id bigint, text string, lang string")
    model = language.fit(docs)
    block = next(blocks(pa.array(["ab"])))
    assert language.word_bits(block, np.arange(1), model).tolist() == [[3.0]]


def test_pipeline_on_the_small_tables(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    assert corpus_pipeline.run(spark, folder).columns == packing.COLUMNS
