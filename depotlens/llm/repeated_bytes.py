"""Removal of long byte strings that occur more than once anywhere in a corpus.

The texts are parsed into phrases by a rolling hash: every string of ``length``
bytes belongs to the smallest hash among the groups of ``length / 4`` bytes
inside it, and neighbouring strings with the same one form a phrase.  Equal
strings have equal smallest hashes whatever surrounds them, so copies are
parsed alike, and a string can only recur in phrases of the same hash.

Phrases are compared first.  One whose hash occurs nowhere else holds nothing
that recurs; one that recurs as a whole is settled at once, which covers all of
a copied passage but its ends.  Only phrases that share their hash but differ
somewhere are taken apart, into blocks of ``BLOCK`` neighbouring strings.  These
have all bytes but a few at their ends in common, so again blocks without a
counterpart are dropped, equal ones are settled together, and only what is left
is compared string by string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.llm.tables import read_documents, stored
from depotlens.llm.words import ByteRuns, mix, text_blocks

ROW = ["r1", "r2"]
PHRASES = "r1 bigint, r2 bigint, least bigint, whole bigint, first int, last int, loop boolean"
BLOCKS = "r1 bigint, r2 bigint, core bigint, before binary, after binary, first int, last int"
SLOT_BITS = 22
BLOCK = 16


def _phrases(data: np.ndarray, edges: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The phrases of some texts.

    For each its text, its smallest hash, its own hash, its first and last
    string, and whether it holds the same string twice.
    """
    hashes, group = ByteRuns(data), length // 4
    starts = np.zeros(len(data) + 1, np.int64)
    long = np.diff(edges) >= length
    starts[edges[:-1][long]] += 1
    starts[edges[1:][long] - length + 1] -= 1
    at = np.flatnonzero(np.cumsum(starts[:-1]))
    if not len(at):
        return at, at, at, at, at, at > 0
    begin = np.arange(len(data) - group + 1)
    groups = hashes.of(begin, begin + group)
    least, width, span = groups, 1, length - group + 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    least = least[at]
    new = np.append(True, (least[1:] != least[:-1]) | (np.diff(at) > 1))
    first, last = at[new], at[np.append(new[1:], True)]
    text = np.searchsorted(edges, first, "right") - 1
    whole = hashes.of(first, last + length)
    # A string can only recur in its phrase if the smallest hash does.
    slots = np.bincount((groups >> np.uint64(64 - SLOT_BITS)).view(np.int64), minlength=1 << SLOT_BITS)
    maybe = (slots[(least[new] >> np.uint64(64 - SLOT_BITS)).view(np.int64)] > 1) & (last > first)
    loop = np.zeros(len(first), bool)
    phrase = np.cumsum(new) - 1
    at, phrase = at[maybe[phrase]], phrase[maybe[phrase]]
    strings = mix(hashes.of(at, at + length) + phrase.astype(np.uint64))
    order = np.argsort(strings)
    loop[phrase[order[1:][strings[order[1:]] == strings[order[:-1]]]]] = True
    return text, least[new].view(np.int64), whole.view(np.int64), first - edges[text], last - edges[text], loop


def _cut(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.Array:
    """The bytes from each start to its stop."""
    size = stop - start
    bounds = np.append(0, np.cumsum(size))
    at = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - start, size)
    offsets = pa.py_buffer(bounds.astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(start), [None, offsets, pa.py_buffer(data[at])])


def _blocks(data: np.ndarray, least: np.ndarray, low: np.ndarray, high: np.ndarray, length: int) -> tuple:
    """The blocks of the phrases with these smallest hashes, first and last strings.

    A string's block follows from where its smallest hash lies in it, so equal
    strings are at the same place of blocks with the same core.  For each block
    its phrase, the hash of the core, the bytes before and after it that its
    strings have, and its first and last string.
    """
    hashes, group = ByteRuns(data), length // 4
    span = length - group + 1

    def spread(size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        phrase = np.repeat(np.arange(len(size)), size)
        return phrase, np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - low, size)

    phrase, at = spread(high - low + span)
    hits = np.flatnonzero(hashes.of(at, at + group) == least[phrase])
    keys = phrase[hits] * (len(data) + 1) + at[hits]
    phrase, at = spread(high - low + 1)
    place = keys[np.searchsorted(keys, phrase * (len(data) + 1) + at)] % (len(data) + 1)
    core = place - (place - at) // BLOCK * BLOCK
    new = np.append(True, (phrase[1:] != phrase[:-1]) | (core[1:] != core[:-1]) | (place[1:] != place[:-1]))[: len(at)]
    first, last, core = at[new], at[np.append(new[1:], True)[: len(at)]], core[new]
    end = core + length - BLOCK + 1
    return phrase[new], hashes.of(core, end).view(np.int64), _cut(data, first, core), _cut(data, end, last + length), first, last


def remove_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs`` without the bytes that a string of ``length`` bytes covers which starts anywhere else too.

    Texts are taken as UTF-8.  All occurrences go, also those that overlap
    each other in one text, and none extends over two texts; strings are judged
    on the texts as given.  A null text has no bytes.  Rows that repeat a
    document are copies of each other.  Other columns are ignored; an empty
    table gives an empty result.  A text is handled whole, in some fifty times
    its size.

    Returns ``doc_id, kept, n_bytes, n_removed, n_spans``: the bytes that stay,
    joined, the number before, that of removed bytes and of the unbroken runs
    that they formed.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        "doc_id", text.alias("text"),
        *[F.xxhash64(F.lit(k), F.col("doc_id"), text).alias(r) for k, r in enumerate(ROW)],
    )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, edges in text_blocks(batch.column(0)):
                of, *found = _phrases(data, edges, length)
                of = pa.array(of + first)
                arrays = [batch.column(1).take(of), batch.column(2).take(of), *map(pa.array, found)]
                arrays[4:6] = [a.cast(pa.int32()) for a in arrays[4:6]]
                yield pa.RecordBatch.from_arrays(arrays, [c.split()[0] for c in PHRASES.split(", ")])

    phrases = stored(rows.select("text", *ROW).mapInArrow(parse, PHRASES), "phrases")
    kinds = phrases.groupBy("least", "whole").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(*ROW, "first", "last")).alias("one"), F.max("loop").alias("loop")
    )
    kinds = stored(kinds, "phrase-kinds")
    mixed = kinds.groupBy("least").agg(
        F.count(F.lit(1)).alias("kinds"), F.min("n").alias("rarest"), F.max("loop").alias("loop")
    )
    # Where every kind occurs several times, all phrases are settled as wholes.
    mixed = mixed.where("rarest = 1 and (kinds > 1 or loop)").select("least")
    settled = phrases.join(kinds.where("n > 1").select("least", "whole"), ["least", "whole"], "left_semi")
    settled = settled.select(*ROW, "first", (F.col("last") + length).alias("stop"))

    # One phrase of each remaining kind, taken apart into blocks.
    apart = kinds.join(mixed, "least", "left_semi").select(
        "one.r1", "one.r2", F.struct("least", "one.first", "one.last").alias("phrase")
    )
    wanted = apart.groupBy(*ROW).agg(F.collect_list("phrase").alias("phrases"))
    texts = rows.dropDuplicates(ROW).join(wanted, ROW).select("text", *ROW, "phrases")

    def take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, edges in text_blocks(batch.column(0)):
                part = batch.column(3).slice(first, len(edges) - 1)
                of = np.repeat(np.arange(len(part)), part.value_lengths().to_numpy())
                least, low, high = (np.asarray(c) for c in part.flatten().flatten())
                phrase, core, before, after, start, last = _blocks(
                    data, least.view(np.uint64), low + edges[of], high + edges[of], length
                )
                text = pa.array(of[phrase] + first)
                arrays = [
                    batch.column(1).take(text), batch.column(2).take(text), pa.array(core), before, after,
                    *(pa.array((x - edges[of[phrase]]).astype(np.int32)) for x in (start, last)),
                ]
                yield pa.RecordBatch.from_arrays(arrays, [c.split()[0] for c in BLOCKS.split(", ")])

    blocks = stored(texts.mapInArrow(take_apart, BLOCKS), "blocks")
    same = ["core", "before", "after"]
    alike = blocks.groupBy(*same).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*ROW, "first", "last")).alias("one"))
    alike = stored(alike, "block-kinds")
    again = blocks.join(alike.where("n > 1").select(*same), same, "left_semi").select(
        *ROW, "first", (F.col("last") + length).alias("stop")
    )
    cores = alike.groupBy("core").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("rarest"))
    open_ = alike.join(cores.where("kinds > 1 and rarest = 1").select("core"), "core", "left_semi")
    # A string has the core, some bytes before it, and so many after it that it is long enough.
    lead = F.length("before") - (F.col("place") - F.col("one.first"))
    strings = open_.select("*", F.explode(F.sequence("one.first", "one.last")).alias("place")).select(
        "core", F.struct("one.r1", "one.r2", "place").alias("at"), (F.col("n") == 1).alias("open"), lead.alias("lead"),
        F.concat(F.substring("before", F.length("before") - lead + 1, lead),
                 F.substring("after", F.lit(1), BLOCK - 1 - lead)).alias("ends"),
    )
    strings = stored(strings, "strings")
    twice = strings.groupBy("core", "lead", "ends").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    found = strings.where("open").join(twice, ["core", "lead", "ends"], "left_semi").select(
        "at.r1", "at.r2", "at.place", (F.col("at.place") + length).alias("stop")
    )
    settled = settled.union(again)
    spans = settled.union(found).groupBy(*ROW).agg(F.collect_list(F.struct("first", "stop")).alias("spans"))
    joined = rows.join(spans, ROW, "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(_without, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch.column(1), batch.column(2)):
            raw = np.frombuffer(text.as_buffer(), np.uint8) if len(text.as_buffer()) else np.zeros(0, np.uint8)
            if not spans.is_valid:
                out.append((raw.tobytes(), len(raw), 0, 0))
                continue
            first, stop = (np.asarray(c) for c in spans.values.flatten())
            change = np.bincount(first, minlength=len(raw) + 1) - np.bincount(stop, minlength=len(raw) + 1)
            gone = np.cumsum(change[:-1]) > 0
            runs = np.count_nonzero(gone & ~np.append(False, gone[:-1]))
            out.append((raw[~gone].tobytes(), len(raw), int(gone.sum()), runs))
        kept, *numbers = zip(*out) if out else [()] * 4
        arrays = [batch.column(0).cast(pa.int64()), pa.array(kept, pa.binary()), *(pa.array(n, pa.int64()) for n in numbers)]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder without strings of 400 bytes that occur twice, and a digest of what stays."""
    left = remove_repeated_bytes(read_documents(spark, folder))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
