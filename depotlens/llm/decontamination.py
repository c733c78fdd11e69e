"""Benchmark decontamination that also finds re-parameterised questions.

Texts are read as templates: numbers, units after numbers, and names become
typed placeholders, and letter case does not count elsewhere.  Windows of template
words are joined by hash between documents and benchmark items.  Names are told
by their capitals, so each window also takes part with its names as plain words,
which are the same in any letter case.  Windows with few literal words match only
with the same values.  A document that
asks an item's question with other numbers or names has the same windows.  The
new values are free: values that differ in the item may become equal, and equal
ones may become different, as small numbers often do.  Enough literal words in
each window keep common phrases from counting.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.llm.membership import HashFilter, hash_filter
from depotlens.llm.tables import read_documents, stored
from depotlens.llm.words import Block, blocks, mix

WINDOW = 8
MIN_LITERALS = 4
MIN_WORDS = 13

# Units of measure, time and money that may follow a number.
UNITS = (
    "mm cm m km in inch inches ft foot feet yd yard yards mile miles mg g kg lb lbs oz ton tons"
    " ml l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour"
    " hours day days week weeks month months year years percent dollar dollars cent cents euro"
    " euros pound pounds mph kmh"
).split()

LITERAL, NUMBER, UNIT, NAME = range(4)
WINDOWS = (
    "doc_id bigint, version bigint, size int, windows int, free_windows int, free boolean, at int,"
    " template bigint, verbatim bigint"
)

_letter, _digit, _upper, _ends = (np.zeros(256, bool) for _ in range(4))
_digit[48:58] = True
_upper[65:91] = True
_letter[97:123] = _letter[65:91] = _letter[128:] = True
_ends[[ord(c) for c in ".!?:;\n\"()"]] = True


def _in_word(data: np.ndarray) -> np.ndarray:
    """Letters and digits, and a point or comma between two digits."""
    digit = _digit[data]
    inside = digit | _letter[data]
    if len(data) > 2:
        mark = (data[1:-1] == 46) | (data[1:-1] == 44)
        inside[1:-1] |= mark & digit[:-2] & digit[2:]
    return inside


_unit_hashes = np.sort(next(blocks(pa.array([" ".join(UNITS)]), True, _in_word)).words)


def _kinds(block: Block) -> np.ndarray:
    """What each word is in a template.

    A number starts with a digit, and a unit is one of ``UNITS`` after a
    number.  A name is a capitalised word within a sentence.
    """
    first = block.raw[block.start]
    second = block.raw[np.minimum(block.start + 1, block.stop - 1)]
    number = _digit[first]
    follows = np.ones(len(number), bool)
    follows[block.bounds[:-1][np.diff(block.bounds) > 0]] = False
    after_number = follows & np.concatenate([[False], number[:-1]])
    place = np.searchsorted(_unit_hashes, block.words).clip(0, len(_unit_hashes) - 1)
    unit = after_number & (_unit_hashes[place] == block.words)
    ends = np.concatenate([[0], np.cumsum(_ends[block.raw])])
    gap = ends[block.start] - ends[np.concatenate([[0], block.stop[:-1]])]
    capital = _upper[first] & _letter[second] & ~_upper[second]
    name = capital & follows & (gap == 0)
    return np.select([number, unit, name], [NUMBER, UNIT, NAME], LITERAL)


def _caseless(block: Block) -> np.ndarray:
    """The hashes of the block's words without regard to letter case, in any script.

    Upper-casing first makes letters equal that share a capital.  It keeps
    letters letters, so the words stay the same ones.
    """
    text = block.raw.tobytes().decode("utf-8", "replace").upper().casefold()
    return next(blocks(pa.array([text]), in_word=_in_word)).words


def _windows(
    block: Block, ids: pa.Array, versions: pa.Array, size: int, known: HashFilter | None
) -> pa.RecordBatch:
    """The windows of ``size`` words of the block's texts that ``known`` may hold.

    A text of fewer words is one window.  A window is ``free`` if it has enough
    literal words even without its names; with too few even with them, its
    numbers and units count as plain words.
    """
    kind = _kinds(block) if len(block.words) else np.zeros(0, np.int64)
    slots = mix(kind.astype(np.uint64))
    verbatim, text = block.shingles(size)
    named, _ = replace(block, words=np.where((kind == NUMBER) | (kind == UNIT), slots, block.words)).shingles(size)
    nameless, _ = replace(block, words=np.where(kind == LITERAL, block.words, slots)).shingles(size)

    count = np.bincount(text, minlength=len(block.bounds) - 1)
    at = np.arange(len(text)) - np.concatenate([[0], np.cumsum(count)])[text]
    begin = block.bounds[text] + at
    stop = np.minimum(begin + size, block.bounds[text + 1])

    def number_of(chosen: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(chosen)])
        return sums[stop] - sums[begin]

    literals, names = number_of(kind == LITERAL), number_of(kind == NAME)
    free = literals >= MIN_LITERALS
    named = np.where(literals + names >= MIN_LITERALS, named, verbatim)
    free_windows = np.bincount(text[free], minlength=len(count))
    with_names, without = np.ones(len(text), bool), free & (names > 0)
    if known:
        with_names, without = known.holds(named), without & known.holds(nameless)
    chosen = np.concatenate([np.flatnonzero(with_names), np.flatnonzero(without)])
    template = np.concatenate([named[with_names], nameless[without]])
    length, text = (stop - begin)[chosen], text[chosen]
    row = pa.array(block.first + text)
    arrays = [
        ids.take(row), versions.take(row), pa.array(length, pa.int32()), pa.array(count[text], pa.int32()),
        pa.array(free_windows[text], pa.int32()), pa.array(free[chosen]), pa.array(at[chosen], pa.int32()),
        pa.array(template.view(np.int64)), pa.array(verbatim[chosen].view(np.int64)),
    ]
    columns = ["doc_id", "version", "size", "windows", "free_windows", "free", "at", "template", "verbatim"]
    return pa.RecordBatch.from_arrays(arrays, columns)


def _template_windows(rows: DataFrame, sizes: list[int], known: HashFilter | None = None) -> DataFrame:
    """The windows of ``rows``, which has the columns ``doc_id``, ``version`` and ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(2), in_word=_in_word):
                block.words = _caseless(block)
                for size in sizes:
                    yield _windows(block, batch.column(0), batch.column(1), size, known)

    # The space keeps the last word of a text apart from the next text.
    return rows.withColumn("text", F.concat("text", F.lit(" "))).mapInArrow(run, WINDOWS)


def text_version(id_column: str) -> Column:
    """A hash of a row's ID and text, by which leaks are joined back to rows."""
    return F.xxhash64(id_column, F.coalesce(F.col("text").cast("string"), F.lit("")))


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The benchmark items that documents hold, in any letter case or with other numbers, units or names.

    ``items`` has the columns ``item_id`` and ``text``.  An item counts as
    leaked if at least ``MIN_WORDS`` words in a row of its template, give or
    take replaced words between, or its whole template if that is shorter,
    recur in a document at one distance from each other, whatever the values in
    the placeholders.  Where a window has fewer than ``MIN_LITERALS`` literal
    words, as in an item of few words or mostly numbers, the values must be the
    same.  Null and empty texts match nothing; repeated rows give one result;
    an empty table on either side gives an empty result, and other columns are
    ignored.

    Returns a row per document and item: ``doc_id, version`` (see
    ``text_version``), ``item_id, n_windows`` (of the item), ``n_matched`` and
    ``same_values`` (false if only the template matches).
    """
    asked = items.select(F.col("item_id").cast("bigint").alias("doc_id"), text_version("item_id").alias("version"), "text")
    asked = stored(_template_windows(asked, [WINDOW]).distinct(), "item-windows")
    # Items shorter than a window are looked for at their own length.
    sizes = [r["size"] for r in asked.select("size").distinct().collect()]
    texts = docs.select("doc_id", text_version("doc_id").alias("version"), "text")
    found = _template_windows(texts, sizes, hash_filter(asked, "template"))
    found = found.select("doc_id", "version", "at", "template", "verbatim")

    item = asked.drop("size").toDF(
        "item_id", "item", "n_windows", "n_free", "free", "item_at", "template", "item_verbatim"
    )
    matches = found.join(item, "template").withColumn("shift", F.col("at") - F.col("item_at"))
    # One alignment of an item with a document; its sets are no longer than the item.
    aligned = matches.groupBy("doc_id", "version", "item_id", "item", "n_windows", "n_free", "shift").agg(
        F.size(F.collect_set("item_at")).alias("n_matched"),
        F.size(F.collect_set(F.when(F.col("free"), F.col("item_at")))).alias("free_matched"),
        F.bool_and(F.col("verbatim") == F.col("item_verbatim")).alias("same"),
    )
    most = F.lit(MIN_WORDS - WINDOW + 1)
    # Windows that are mostly names and numbers recur only with the same ones.
    with_others = (F.col("n_free") > 0) & (F.col("free_matched") >= F.least("n_free", most))
    return (
        aligned.where((F.col("n_matched") >= F.least("n_windows", most)) | with_others)
        .groupBy("doc_id", "version", "item_id", "n_windows")
        .agg(F.max("n_matched").alias("n_matched"), F.bool_or("same").alias("same_values"))
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the folder that hold an item of its ``benchmark`` table, with the item."""
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return find_leaks(read_documents(spark, folder), items).drop("version")
