"""Toxicity scores from compression distance.

Two zstandard dictionaries are made from labelled texts: one of the words that
toxic texts use and ordinary ones don't, one of ordinary words.  Every window
of a text, a word with the space before it, is compressed with each.  A window
that the toxic dictionary shortens by more than a threshold is a hit, and a
text with enough different hits is toxic.  Inflected and compound forms share
their stem with a word of the dictionary and are hits too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.llm.line_dedup import LOWER, UPPER
from depotlens.llm.tables import bounded_sample, fold, read_documents, read_labels, stored
from depotlens.llm.words import Block, blocks

SAMPLE_DOCS = 4000
DICTIONARY_BYTES = 32768
LEVEL = 3
MIN_CONTEXTS = 4
MIN_RATIO = 16
MOST_SAVED = 8
MOST_HITS = 9
FALSE_ALARM_COST = 5  # as many missed toxic texts, each relative to its label's number of texts

# zstandard stores very short inputs as they are and looks for no match in the
# last few bytes, so a run that costs the same with any dictionary follows the word.
TAIL = np.frombuffer(b" " + b"\n" * 15, np.uint8)


@dataclass(frozen=True)
class ToxicityModel:
    """The two dictionaries, the bytes a hit must save and the hits a toxic text has."""

    toxic: bytes
    ordinary: bytes
    saved: int = 4
    hits: int = 1


def _letter(data: np.ndarray) -> np.ndarray:
    return ((data >= 97) & (data <= 122)) | (data >= 128)


@lru_cache(maxsize=2)
def _compressors(model: ToxicityModel) -> list[zstandard.ZstdCompressor]:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False
    )
    kind = zstandard.DICT_TYPE_RAWCONTENT
    return [
        zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(content or b" " * 8, dict_type=kind),
            compression_params=parameters,
        )
        for content in (model.ordinary, model.toxic)
    ]


def _bytes_saved(block: Block, words: np.ndarray, model: ToxicityModel) -> np.ndarray:
    """By how many bytes the toxic dictionary beats the ordinary one, for some words of the block."""
    if not len(words):
        return np.zeros(0, np.int64)
    length = block.stop[words] - block.start[words]
    size = length + 1 + len(TAIL)
    begin = np.cumsum(size) - size
    text = np.empty(size.sum(), np.uint8)
    text[begin] = 32
    within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    text[np.repeat(begin + 1, length) + within] = block.data[np.repeat(block.start[words], length) + within]
    text[(begin + 1 + length)[:, None] + np.arange(len(TAIL))] = TAIL
    windows = zstandard.BufferWithSegments(
        text.tobytes(), np.stack([begin, size], 1).astype(np.uint64).tobytes()
    )
    ordinary, toxic = (
        np.fromiter(map(len, c.multi_compress_to_buffer(windows)), np.int64, len(words))
        for c in _compressors(model)
    )
    return ordinary - toxic


def _hits(block: Block, model: ToxicityModel, known: dict[int, int]) -> np.ndarray:
    """For every text of the block, how many different words save at least 0, 1, 2, ... bytes."""
    kinds, first, which = np.unique(block.words, return_index=True, return_inverse=True)
    keys = kinds.tolist()
    new = [k for k, key in enumerate(keys) if key not in known]
    if len(known) > 2_000_000:
        known.clear()
        new = list(range(len(keys)))
    saved = _bytes_saved(block, first[new], model).clip(0, MOST_SAVED).tolist()
    known.update(zip(map(keys.__getitem__, new), saved))
    by_kind = np.fromiter(map(known.__getitem__, keys), np.int64, len(keys))
    telling = np.flatnonzero(by_kind[which] > 0)
    text = np.searchsorted(block.bounds, telling, "right") - 1
    pairs = np.unique(text * len(keys) + which[telling]) if len(keys) else telling
    texts = len(block.bounds) - 1
    cells = pairs // max(1, len(keys)) * (MOST_SAVED + 1) + by_kind[pairs % max(1, len(keys))]
    counts = np.bincount(cells, minlength=texts * (MOST_SAVED + 1)).reshape(texts, -1)
    return counts[:, ::-1].cumsum(1)[:, ::-1]


def _word_counts(sample: DataFrame) -> DataFrame:
    """In how many different contexts a word stands in toxic and in ordinary texts.

    Contexts are counted rather than occurrences or texts, because copies of
    one text repeat its words with their neighbours.
    """
    text = F.translate(F.coalesce(F.col("text"), F.lit("")), UPPER, LOWER)
    words = F.filter(F.split(text, r"[\x00-\x60\x7B-\x7F]+"), lambda w: w != "")
    near = F.transform(words, lambda w: F.xxhash64(w))
    pairs = F.arrays_zip(
        words.alias("word"),
        F.concat(F.array(F.lit(0).cast("bigint")), near).alias("before"),
        F.concat(F.slice(near, 2, 1 << 30), F.array(F.lit(0).cast("bigint"))).alias("after"),
    )
    each = sample.select("toxic", F.explode(pairs).alias("p")).where("p.word is not null")

    def contexts(toxic: int) -> Column:
        sides = [F.size(F.collect_set(F.when(F.col("toxic") == toxic, F.col(f"p.{s}")))) for s in ("before", "after")]
        return F.least(*sides)

    return each.groupBy("p.word").agg(contexts(1).alias("toxic"), contexts(0).alias("ordinary"))


def _dictionary(words: DataFrame, by: str) -> bytes:
    """The words with the most contexts, the most frequent last, where matches cost least."""
    rows = words.orderBy(F.desc(by), "word").limit(DICTIONARY_BYTES // 3).select("word").collect()
    content, size = [], 0
    for (word,) in rows:
        size += len(word.encode()) + 1
        if size > DICTIONARY_BYTES:
            break
        content.append(b" " + word.encode())
    return b"".join(reversed(content))


def fit(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Make the dictionaries and calibrate the thresholds on labelled texts.

    ``labels`` has the columns ``doc_id`` and ``toxic`` (0, 1 or null).  About
    ``sample_docs`` texts of each label are used, chosen by a hash of their ID;
    three quarters make the dictionaries, the others set the thresholds.
    Without texts of both labels every text counts as not toxic.
    """
    marked = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = bounded_sample(marked, "toxic", sample_docs, F.col("doc_id"))
    part = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(4))
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("part", part), "toxicity-sample")
    counts = stored(_word_counts(sample.where("part > 0")).where("toxic >= 2 or ordinary >= 2"), "toxicity-words")
    totals = counts.agg(F.sum("toxic"), F.sum("ordinary")).first()
    share = (totals[0] or 0) / max(1, totals[1] or 0)
    own = counts.where((F.col("toxic") >= MIN_CONTEXTS) & (F.col("toxic") >= MIN_RATIO * share * (F.col("ordinary") + 1)))
    model = ToxicityModel(_dictionary(own, "toxic"), _dictionary(counts.where("ordinary >= 2"), "ordinary"))
    if not model.toxic:
        return ToxicityModel(b"", model.ordinary, MOST_SAVED, 1 << 30)
    table = _hit_table(sample.where("part = 0"), model).collect()
    errors = np.zeros((MOST_SAVED + 1, MOST_HITS + 1))
    of_label = {k: max(1, sum(r["docs"] for r in table if r["toxic"] == k and r["saved"] == 1)) for k in (0, 1)}
    for toxic, saved, hits, docs_ in table:
        wrong = np.arange(MOST_HITS + 1) > hits if toxic else np.arange(MOST_HITS + 1) <= hits
        errors[saved] += wrong * (1 if toxic else FALSE_ALARM_COST) * docs_ / of_label[toxic]
    errors[:, 0] = errors[:2] = np.inf
    best = np.argwhere(errors <= errors.min() + 1e-9)
    saved, hits = best[np.lexsort((best[:, 1], abs(best[:, 0] - 5)))[0]].tolist()
    return ToxicityModel(model.toxic, model.ordinary, saved, hits)


def _hit_table(sample: DataFrame, model: ToxicityModel) -> DataFrame:
    """How many texts of each label have how many hits, for every number of bytes saved."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, int] = {}
        for batch in batches:
            for block in blocks(batch.column(1), lower=True, in_word=_letter):
                hits = _hits(block, model, known).clip(0, MOST_HITS)
                toxic = batch.column(0).slice(block.first, len(hits)).to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(toxic, MOST_SAVED + 1), pa.int32()),
                        pa.array(np.tile(np.arange(MOST_SAVED + 1), len(hits)), pa.int32()),
                        pa.array(hits.ravel(), pa.int32()),
                    ],
                    ["toxic", "saved", "hits"],
                )

    rows = sample.select("toxic", "text").mapInArrow(run, "toxic int, saved int, hits int")
    return rows.groupBy("toxic", "saved", "hits").agg(F.count(F.lit(1)).alias("docs"))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every row of ``docs`` with a fitted model.

    Only the text counts: a null or empty text has no hits, rows that repeat a
    text get the same score, and other columns are ignored.  An empty table
    gives an empty result.

    Returns ``doc_id, score, hits``: the score is 0.5 or more exactly if the
    text has as many different hits as the model asks for.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, int] = {}
        for batch in batches:
            for block in blocks(batch.column(1), lower=True, in_word=_letter):
                hits = _hits(block, model, known)[:, model.saved]
                scores = 1 / (1 + np.exp(np.minimum(model.hits - 0.5 - hits, 700.0)))
                ids = batch.column(0).slice(block.first, len(hits))
                yield pa.RecordBatch.from_arrays([ids, pa.array(scores), pa.array(hits)], ["doc_id", "score", "hits"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, "doc_id bigint, score double, hits bigint")


def toxic_documents(spark: SparkSession, folder: str, folds: int = 5) -> DataFrame:
    """The toxicity of every document of the folder, learnt from its ``labels`` table.

    Documents of fold 0 are held out: their labels are not used.  Returns
    ``doc_id, held_out, score, predicted``.
    """
    docs, labels = read_documents(spark, folder), read_labels(spark, folder)
    model = fit(docs, labels.where(fold(F.col("doc_id"), folds) != 0))
    return score(docs, model).select(
        "doc_id",
        (fold(F.col("doc_id"), folds) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
