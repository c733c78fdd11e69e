"""Removal of long passages that an earlier document already holds.

Texts are compared by their windows of ``window`` words: a longer passage that
recurs is the union of the windows inside it, so windows of one length find it
whole.  A window is sent only if it may recur: each has an anchor, the smallest
hash among the shorter word groups inside it, and equal windows have equal
anchors, so a window whose anchor lies in one document only cannot recur.  The
windows that remain are grouped by the hash of all their words, and equal ones
are compared by document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotlens.llm.membership import HashFilter, hash_filter
from depotlens.llm.tables import read_documents
from depotlens.llm.words import Block, blocks

LAST_ID = (1 << 63) - 1


def _anchors(block: Block, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The word numbers at which a window starts, and each window's anchor."""
    size = window // 2
    smallest, width = block.grams(size), 1
    span = window - size + 1
    while width < span:
        step = min(width, span - width)
        smallest = np.concatenate([np.minimum(smallest[:-step], smallest[step:]), smallest[-step:]])
        width += step
    starts = np.zeros(len(block.words) + 1, np.int64)
    for _, a, b in block.texts():
        if b - a >= window:
            starts[a] += 1
            starts[b - window + 1] -= 1
    at = np.flatnonzero(np.cumsum(starts[:-1]))
    return at, smallest[at].view(np.int64)


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` without the words that an equal passage of an earlier document covers.

    Words are separated by ASCII white space.  A window of ``window``
    consecutive words of a document goes if the same words also start in a
    document with a smaller ``doc_id``; this is judged on the texts as given,
    not on what is left.  A null text has no words.  Rows without a ``doc_id``
    come after all others.  Rows that repeat a ``doc_id`` never make each other
    go.  Other columns are ignored; an empty table gives an empty result.

    Returns ``doc_id, text, n_words, n_removed``: the words that stay, joined
    by one space, the number of words before, and of those removed.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        "doc_id",
        F.coalesce("doc_id", F.lit(LAST_ID)).alias("place"),
        text.alias("text"),
        F.xxhash64(text).alias("version"),
    )

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column(0).to_numpy()
            for block in blocks(batch.column(1)):
                at, anchor = _anchors(block, window)
                place = places[block.first + np.searchsorted(block.bounds, at, "right") - 1]
                new = np.ones(len(at), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (place[1:] != place[:-1])
                yield _batch(anchor=anchor[new], place=place[new])

    shared = (
        rows.select("place", "text")
        .mapInArrow(anchors, "anchor bigint, place bigint")
        .groupBy("anchor")
        .agg(F.min("place").alias("first"), F.max("place").alias("last"))
        .where("first < last")
    )
    recurring = hash_filter(shared, "anchor")

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, versions = (batch.column(k).to_numpy() for k in (0, 1))
            for block in blocks(batch.column(2)):
                yield _suffixes(block, places, versions, window, recurring)

    sent = rows.select("place", "version", "text").mapInArrow(
        suffixes, "node bigint, place bigint, version bigint, start int, settled boolean"
    )
    node = Window.partitionBy("node", "settled")
    repeats = (
        sent.withColumn("first", F.min("place").over(node))
        .where("settled or first < place")
        .groupBy("place", "version")
        .agg(F.collect_set("start").alias("starts"))
    )
    joined = rows.join(repeats, ["place", "version"], "left").select("doc_id", "text", "starts")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _kept_words(batch, window)

    return joined.mapInArrow(kept, "doc_id bigint, text string, n_words bigint, n_removed bigint")


def _suffixes(
    block: Block, places: np.ndarray, versions: np.ndarray, window: int, recurring: HashFilter
) -> pa.RecordBatch:
    """The block's windows that may recur, of equal ones only those of the first document.

    The other windows are known to go already; they are marked as settled.
    """
    at, anchor = _anchors(block, window)
    at = at[recurring.holds(anchor)]
    row = np.searchsorted(block.bounds, at, "right") - 1
    place, version = places[block.first + row], versions[block.first + row]
    node = block.grams(window)[at].view(np.int64)
    order = np.lexsort((place, node))
    ranked = node[order]
    head = np.ones(len(at), bool)
    head[1:] = ranked[1:] != ranked[:-1]
    first = place[order][head][np.cumsum(head) - 1] if len(at) else place
    settled = np.zeros(len(at), bool)
    settled[order] = place[order] > first
    start = (at - block.bounds[row]).astype(np.int32)
    # A settled window needs no company: any evenly spread value does as its node.
    node = np.where(settled, version + start, node)
    return _batch(node=node, place=place, version=version, start=start, settled=settled)


def _kept_words(batch: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    for block in blocks(batch.column(1)):
        count = len(block.bounds) - 1
        starts = batch.column(2).slice(block.first, count)
        lengths = pc.fill_null(pc.list_value_length(starts), 0).to_numpy()
        begin = starts.flatten().to_numpy() + np.repeat(block.bounds[:-1], lengths)
        cover = np.zeros(len(block.words) + 1, np.int64)
        np.add.at(cover, begin, 1)
        np.add.at(cover, begin + window, -1)
        stays = np.cumsum(cover[:-1]) == 0
        raw, first, last = block.data.tobytes(), block.start.tolist(), block.stop.tolist()
        texts, totals, removed = [], [], []
        for _, a, b in block.texts():
            inside = np.flatnonzero(stays[a:b]) + a
            texts.append(b" ".join([raw[first[j] : last[j]] for j in inside.tolist()]))
            totals.append(b - a)
            removed.append(b - a - len(inside))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0).slice(block.first, count),
                pa.array(texts, pa.binary()).cast(pa.string()),
                pa.array(totals, pa.int64()),
                pa.array(removed, pa.int64()),
            ],
            ["doc_id", "text", "n_words", "n_removed"],
        )


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder without passages of 50 words that an earlier one holds.

    Returns ``doc_id, n_words, n_removed, kept_sha256``, the last a digest of
    the words that stay, joined by one space.
    """
    kept = remove_repeats(read_documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
