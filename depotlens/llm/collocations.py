"""Phrases whose words belong together, mined with a trie of frequent phrases.

A phrase can only be frequent if the phrase without its last word is.  So
phrases grow by one word a pass: a double-array trie of those found so far is
sent to all tasks, where numpy moves every position of the texts through it at
once, level by level, and each position that is left in an accepting state
offers one candidate, the state's phrase with the next frequent word.  Spark
adds up the candidates' counts, and the frequent ones become the trie's next
level.  A trie sent at once has a bounded number of states; when there are more
phrases, the texts pass through one shard of them after another.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotlens.llm.tables import read_documents, stored
from depotlens.llm.words import Block, blocks, mix

MAX_WORDS = 5
SHARD_STATES = 8_000_000  # a shard takes at most some 100 MB
UNKNOWN = "und"
TRIED = 128  # places that are tried at once

_ends_piece = np.zeros(256, bool)
_ends_piece[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
_between = _ends_piece.copy()
_between[[9, 32]] = True


def _in_word(data: np.ndarray) -> np.ndarray:
    return ~_between[data]


def _keys(block: Block, languages: list[str]) -> np.ndarray:
    """A 64-bit hash of every word of the block together with its text's language."""
    salts = {x: int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in set(languages)}
    salt = np.array([salts[x] for x in languages], np.uint64)
    return mix(block.words + np.repeat(salt, np.diff(block.bounds)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch.column(0).to_pylist()
        for block in blocks(batch.column(1), lower=True, in_word=_in_word):
            own = languages[block.first : block.first + len(block.bounds) - 1]
            keys, at, n = np.unique(_keys(block, own), return_index=True, return_counts=True)
            text = np.searchsorted(block.bounds, at, "right") - 1
            raw = block.data.tobytes()
            words = [raw[a:b] for a, b in zip(block.start[at].tolist(), block.stop[at].tolist())]
            arrays = [
                pa.array([own[i] for i in text.tolist()], pa.string()),
                pa.array(words, pa.binary()).cast(pa.string()),
                pa.array(keys.view(np.int64)), pa.array(n),
            ]
            yield pa.RecordBatch.from_arrays(arrays, ["lang", "word", "key", "n"])


class PhraseTrie:
    """A double-array trie: the child of ``state`` by ``word`` is ``base[state] + word`` if ``parent`` there is ``state``.

    The frequent words are the states 1 to ``words``, and 0 is no state.
    """

    def __init__(self, words: int):
        self.base = np.zeros(words + 1, np.int64)
        self.parent = np.zeros(words + 1, np.int64)

    def step(self, state: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The states after one more word each; 0 where the trie has no such phrase."""
        slot = self.base[state] + word
        found = (state > 0) & (word > 0) & (slot > 0) & (slot < len(self.parent))
        slot[~found] = 0
        slot[self.parent[slot] != state] = 0
        return slot

    def grow(self, state: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Add the phrases ``state, word`` (each once, in order of ``state`` and word); return their new states."""
        first = np.flatnonzero(np.diff(state, prepend=-1))
        sizes = np.diff(np.append(first, len(state)))
        old, width = len(self.parent), int(word.max(initial=0)) + 1
        used = np.zeros(2 * len(word) + 2 * width, bool)
        slots, at = np.zeros(len(word), np.int64), 0
        # The states with most children first, each at the next place where all fit between those before.
        several = np.flatnonzero(sizes > 1)
        for k in several[np.argsort(-sizes[several], kind="stable")].tolist():
            own = word[first[k] : first[k] + sizes[k]]
            own = own - own[0]
            while True:
                if at + TRIED + width > len(used):
                    used = np.append(used, np.zeros(len(used) + TRIED, bool))
                free = at + np.flatnonzero(~used[at : at + TRIED])
                fits = free[~used[free[:, None] + own].any(1)]
                if len(fits):
                    break
                at += TRIED
            used[fits[0] + own] = True
            slots[first[k] : first[k] + sizes[k]] = fits[0] + own
        # Any place will do for an only child.
        only = first[sizes == 1]
        used = np.append(used, np.zeros(len(only), bool))
        slots[only] = np.flatnonzero(~used)[: len(only)]
        slots += old
        size = int(slots.max(initial=old - 1)) + 1
        self.base, self.parent = (np.append(a, np.zeros(size - old, np.int64)) for a in (self.base, self.parent))
        self.base[state] = slots - word
        self.parent[slots] = state
        return slots

    def shards(self, words: int, most: int) -> list[tuple[int, int]]:
        """Ranges of first words whose phrases have at most ``most`` states, or a single word each."""
        root = np.arange(len(self.parent))
        while (root > words).any():
            root = np.where(root > words, self.parent[root], root)
        sizes = np.cumsum(np.bincount(root[root > 0], minlength=words + 1))
        cuts, last = [1], 0
        while cuts[-1] <= words:
            cuts.append(max(int(np.searchsorted(sizes, last + most, "right")), cuts[-1] + 1))
            last = int(sizes[min(cuts[-1] - 1, words)])
        return list(zip(cuts, cuts[1:]))

    def part(self, words: int, low: int, high: int) -> PhraseTrie:
        """The trie of the phrases whose first word is in ``low`` to ``high``."""
        if low == 1 and high > words:
            return self
        inside = np.zeros(len(self.parent), bool)
        inside[low:high] = True
        # Parents have smaller states than their children's level, so a few passes reach all.
        for _ in range(MAX_WORDS):
            inside[words + 1 :] = inside[self.parent[words + 1 :]] & (self.parent[words + 1 :] > 0)
        kept = np.flatnonzero(inside)
        trie = PhraseTrie(0)
        size = int(kept.max(initial=0)) + 1
        trie.base, trie.parent = self.base[:size].copy(), np.where(inside[:size], self.parent[:size], 0)
        return trie


def _encode(docs: DataFrame, keys: np.ndarray) -> DataFrame:
    """The texts as the numbers of their frequent words, 0 for any other word and between pieces."""
    shared = docs.sparkSession.sparkContext.broadcast(keys)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column(0).to_pylist()
            for block in blocks(batch.column(1), lower=True, in_word=_in_word):
                if not len(block.words) or not len(shared.value):
                    continue
                found = _keys(block, languages[block.first : block.first + len(block.bounds) - 1])
                at = np.minimum(np.searchsorted(shared.value, found), len(shared.value) - 1)
                number = np.where(shared.value[at] == found, at + 1, 0)
                ends = np.concatenate([[0], np.cumsum(_ends_piece[block.data])])
                new = np.zeros(len(number), bool)
                new[1:] = ends[block.start[1:]] > ends[block.stop[:-1]]
                new[block.bounds[:-1][np.diff(block.bounds) > 0]] = True
                out = np.zeros(len(number) + new.sum(), np.int32)
                out[np.arange(len(number)) + np.cumsum(new)] = number
                # Of neighbouring zeros one is enough.
                out = out[(out > 0) | (np.append(out[1:], 0) > 0)]
                yield pa.RecordBatch.from_arrays([pa.array([out.tobytes()], pa.binary())], ["ids"])

    return stored(docs.mapInArrow(encode, "ids binary"), "word-numbers")


def _grown(texts: DataFrame, trie: PhraseTrie, low: int, high: int, length: int, min_count: int) -> DataFrame:
    """How often each frequent phrase of ``length`` words occurs that starts with a word from ``low`` to ``high``."""
    shared = texts.sparkSession.sparkContext.broadcast(trie)

    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids in batch.column(0):
                ids = np.frombuffer(ids.as_buffer(), np.int32).astype(np.int64)
                size = len(ids) - length + 1
                if size < 1:
                    continue
                state = np.where((ids >= low) & (ids < high), ids, 0)[:size]
                for k in range(1, length - 1):
                    state = shared.value.step(state, ids[k : k + size])
                last = ids[length - 1 :]
                both = np.flatnonzero((state > 0) & (last > 0))
                pairs, n = np.unique(state[both] << 32 | last[both], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    counts = texts.mapInArrow(offer, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("a"))
    return stored(counts.where(F.col("a") >= min_count), "phrases")


def phrase_counts(docs: DataFrame, min_count: int = 100, shard_states: int = SHARD_STATES) -> tuple[DataFrame, DataFrame]:
    """The frequent phrases of every language, and the number of words of each language.

    Both are described at ``collocations``.  The phrases have ``state, lang,
    phrase, last, a, heads, tails, whole``: the number of occurrences, those
    of the phrase's first 1, 2, ... words and of its last 1, 2, ... words, and
    whether no longer phrase occurs as often around it.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    counted = rows.mapInArrow(_count_words, "lang string, word string, key bigint, n bigint")
    words = stored(
        counted.groupBy("lang", "word").agg(F.min("key").alias("key"), F.sum("n").alias("a")), "words"
    )
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    frequent = words.where(F.col("a") >= min_count)
    keys = np.sort(frequent.select("key").toArrow()["key"].to_numpy().view(np.uint64))
    numbers = pa.table({"key": keys.view(np.int64), "state": np.arange(1, len(keys) + 1)})
    phrases = stored(
        frequent.join(spark.createDataFrame(numbers), "key").select(
            "state", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "a",
            F.array("a").alias("heads"), F.array("a").alias("tails"),
        ),
        "phrases",
    )
    texts, trie = _encode(rows, keys), PhraseTrie(len(keys))
    suffix = np.zeros(len(keys) + 1, np.int64)
    last_words = phrases.select(F.col("state").alias("w"), F.col("phrase").alias("word"))
    levels = []
    for length in range(2, MAX_WORDS + 1):
        shards = trie.shards(len(keys), shard_states)
        found = [
            _grown(texts, trie.part(len(keys), low, high), low, high, length, min_count) for low, high in shards
        ]
        counts = reduce(DataFrame.union, found) if found else spark.createDataFrame([], "pair bigint, a bigint")
        pairs = np.sort(counts.select("pair").toArrow()["pair"].to_numpy())
        state, word = pairs >> 32, pairs & 0xFFFFFFFF
        rest = trie.step(suffix[state], word) if length > 2 else word
        new = trie.grow(state, word)
        suffix = np.append(suffix, np.zeros(len(trie.parent) - len(suffix), np.int64))
        suffix[new] = rest
        links = spark.createDataFrame(pa.table({"pair": pairs, "p": state, "w": word, "q": rest, "state": new}))
        p = phrases.select(F.col("state").alias("p"), "lang", "phrase", "heads")
        q = phrases.select(F.col("state").alias("q"), "tails")
        longer = counts.join(links, "pair").join(p, "p").join(q, "q").join(last_words, "w").select(
            "state", "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), F.col("word").alias("last"), "a",
            F.array_append("heads", F.col("a")).alias("heads"), F.array_append("tails", F.col("a")).alias("tails"),
            "p", "q",
        )
        longer = stored(longer, "phrases")
        around = longer.select("a", F.explode(F.array("p", "q")).alias("state")).groupBy("state").agg(F.max("a").alias("most"))
        levels.append(phrases.join(around, "state", "left").withColumn("whole", F.coalesce(F.col("most") < F.col("a"), F.lit(True))).drop("most", "p", "q"))
        phrases = longer
    levels.append(phrases.drop("p", "q").withColumn("whole", F.lit(True)))
    return reduce(DataFrame.unionByName, levels[1:]), totals


def collocations(docs: DataFrame, min_count: int = 100, top: int = 2000, shard_states: int = SHARD_STATES) -> DataFrame:
    """The ``top`` phrases of two to five words of each language whose words belong together most.

    Texts count with A-Z in lower case.  They end a piece at ``.,;:!?`` and line
    ends, and words at spaces and tabs; phrases lie within a piece, and
    overlapping occurrences all count.  Phrases with ``min_count`` occurrences
    are cut in two at every place; a cut scores how much more often the phrase
    occurs than its parts would side by side by chance, in thousandths, and the
    lowest-scoring cut counts, the earliest on ties.  A phrase that only ever
    occurs within one longer frequent phrase is left out.  A null text counts
    as empty and a null language as ``und``; repeated rows count each; other
    columns are ignored; an empty table gives no phrases.

    Returns ``lang, rank, phrase, a, l, r, n, score``: the occurrences of the
    phrase and of its two parts, the words of the language, and the score.
    """
    phrases, totals = phrase_counts(docs, min_count, shard_states)
    scored = phrases.where("whole").join(totals, "lang").select(
        "lang", "phrase", "a", "n", F.size("heads").alias("k"), "heads", "tails"
    )
    # Exact in 38 digits.
    score = "cast(1000 as decimal(4, 0)) * cast(a as decimal(15, 0)) * cast(n as decimal(19, 0))"
    cut = (
        f"struct(({score}) div (cast(heads[j - 1] as decimal(19, 0)) * cast(tails[k - j - 1] as decimal(19, 0))) as score,"
        " j as j, heads[j - 1] as l, tails[k - j - 1] as r)"
    )
    best = scored.withColumn("cut", F.expr(f"array_min(transform(sequence(1, k - 1), j -> {cut}))"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the folder's documents."""
    return collocations(read_documents(spark, folder))
