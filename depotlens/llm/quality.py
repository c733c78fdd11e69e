"""A quality classifier learnt from good texts and unlabelled web text.

Good texts are marked, but nobody has marked the bad ones of a crawl.  The
risk of a classifier on the bad class is therefore estimated from unlabelled
text: its risk there, less the part that good texts must have in it by the
class prior.  That difference can't be negative for the true distribution, so
where it is for the sample, it counts as zero and is pushed back up.

The classifier adds up one weight for each measure of a text's shape, by the
range in which the measure falls.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from depotlens.llm.tables import bounded_sample, fold, read_documents, read_labels, stored
from depotlens.llm.words import Block, blocks

SAMPLE_DOCS = 8000
RANGES = 12
STEPS = 600
WHOLE_STEPS = 12
RATE = 0.1
PENALTY = 1e-3

_upper, _digit, _mark, _wide, _line = (np.zeros(256, bool) for _ in range(5))
_upper[65:91] = True
_digit[48:58] = True
_mark[33:48] = _mark[58:65] = _mark[91:97] = _mark[123:127] = True
_wide[128:] = True
_line[10] = True
MEASURES = 10


def measures(block: Block) -> np.ndarray:
    """Ten measures of every text's shape, as shares or logarithms; zeros for one without words."""
    texts = len(block.bounds) - 1
    out = np.zeros((texts, MEASURES))
    some = np.flatnonzero(np.diff(block.bounds))
    if not len(some):
        return out
    first, last = block.bounds[some], block.bounds[some + 1]
    begin, end = block.start[first], block.stop[last - 1]
    n_bytes, n_words = end - begin, last - first

    def share(flags: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return (sums[b] - sums[a]) / np.maximum(1, b - a)

    data, words = block.raw, block.words
    twice = np.concatenate([[False], (data[1:] == data[:-1]) & _mark[data[1:]]])
    again = np.concatenate([[False], words[1:] == words[:-1]])
    text = np.repeat(np.arange(len(some)), n_words)
    order = np.lexsort((words, text))
    new = np.ones(len(order), bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (text[1:] != text[:-1])
    distinct = np.bincount(text[new], minlength=len(some))
    out[some] = np.stack(
        [
            share(_upper[data], begin, end),
            share(_digit[data], begin, end),
            share(_mark[data], begin, end),
            share(_wide[data], begin, end),
            share(_line[data], begin, end),
            share(twice, begin, end),
            share(again, first, last),
            np.log(distinct) / np.log(n_words + 1),
            np.log(n_bytes / n_words),
            np.log(n_words),
        ],
        1,
    )
    return out


@dataclass(frozen=True)
class QualityModel:
    """The bounds of each measure's ranges, a weight for each range, and a constant."""

    bounds: np.ndarray
    weights: np.ndarray
    constant: float

    def scores(self, found: np.ndarray) -> np.ndarray:
        total = np.full(len(found), self.constant)
        for k, values in enumerate(found.T):
            total += self.weights[k][np.searchsorted(self.bounds[k], values)]
        return 1 / (1 + np.exp(-total.clip(-700, 700)))


def _measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and, as the column ``found``, the measures of every row's text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                found = pa.array(list(measures(block)), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(found)), found], ["doc_id", "found"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id bigint, found array<double>")


def _matrix(found: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(found, pa.ChunkedArray):
        found = found.combine_chunks()
    return found.flatten().to_numpy(zero_copy_only=False).reshape(-1, MEASURES)


def range_bounds(measured: DataFrame) -> np.ndarray:
    """The bounds of each measure's ranges over all rows of ``measured``, which must have some.

    The far ends of a measure, where junk lies, get ranges of their own.
    """
    shares = sorted([k / RANGES for k in range(1, RANGES)] + [0.01, 0.03, 0.97, 0.99])
    cuts = [F.percentile_approx(F.col("found")[k], shares, 10000) for k in range(MEASURES)]
    return np.array(measured.agg(*[c.alias(f"m{k}") for k, c in enumerate(cuts)]).first())


def ranges_of(found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The range of every measure of every text, numbered through all measures."""
    size = bounds.shape[1] + 1
    return np.stack([np.searchsorted(b, v) + k * size for k, (b, v) in enumerate(zip(bounds, found.T))], 1)


def risk_sums(ranges: np.ndarray, weights: np.ndarray, constant: float) -> np.ndarray:
    """What the risk of texts and its slope are made of, as sums over the texts.

    These are the number of texts, their scores, the slopes of the scores, and
    those slopes again for every range of every measure.
    """
    p = 1 / (1 + np.exp(-(weights[ranges].sum(1) + constant)))
    slope = p * (1 - p)
    slopes = np.bincount(ranges.ravel(), np.repeat(slope, MEASURES), len(weights))
    return np.concatenate([[len(p), p.sum(), slope.sum()], slopes])


def risk_sums_of_all(measured: DataFrame, bounds: np.ndarray, weights: np.ndarray, constant: float) -> np.ndarray:
    """``risk_sums`` over a whole table: each task adds up its own rows, and Spark adds up the tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(weights) + 3)
        for batch in batches:
            total += risk_sums(ranges_of(_matrix(batch.column(0)), bounds), weights, constant)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    sums = measured.select("found").mapInArrow(run, "place bigint, value double").groupBy("place").agg(F.sum("value"))
    return np.array([value for _, value in sorted(map(tuple, sums.collect()))])


def learn(good: np.ndarray, sample: np.ndarray, measured: DataFrame, prior: float) -> QualityModel:
    """Minimise the non-negative unbiased risk over good texts and all unlabelled ones.

    ``prior`` is the share of good texts in the unlabelled ones, ``measured``.
    The first ``STEPS`` steps only look for a good place to start and take
    ``sample`` for them; the last ``WHOLE_STEPS`` use every row.
    """
    bounds = range_bounds(measured)
    size = bounds.shape[1] + 1
    good, sample = ranges_of(good, bounds), ranges_of(sample, bounds)
    weights, constant = np.zeros(MEASURES * size), 0.0
    mean, square = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, STEPS + WHOLE_STEPS + 1):
        of_good = risk_sums(good, weights, constant)
        if step <= STEPS:
            of_web = risk_sums(sample, weights, constant)
        else:
            of_web = risk_sums_of_all(measured, bounds, weights, constant)
        of_good, of_web = of_good / of_good[0], of_web / of_web[0]
        # With the sigmoid loss a text costs 1 - p as a good one and p as a bad one.
        as_bad = of_web[1] - prior * of_good[1]
        slope = of_web - 2 * prior * of_good if as_bad >= 0 else prior * of_good - of_web
        slope = np.append(slope[3:] + PENALTY * weights / len(weights), slope[2])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        move = RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        weights, constant = weights - move[:-1], constant - move[-1]
    return QualityModel(bounds, weights.reshape(MEASURES, size), constant)


def fit(
    docs: DataFrame, labels: DataFrame, prior: float | None = None, sample_docs: int = SAMPLE_DOCS
) -> QualityModel:
    """Learn from about ``sample_docs`` texts marked good and from all texts as unlabelled ones.

    ``labels`` has the columns ``doc_id`` and ``quality``; its good rows (1)
    are trusted, and a hash of the ID chooses among them.  The class prior is
    estimated as the share of good rows in ``labels`` unless given.  Without
    good rows or texts every text counts as good.  Texts are read and measured
    once, whatever their length; all later steps read ten numbers a text.
    """
    marked = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    if prior is None:
        prior = marked.agg(F.avg("quality")).first()[0]
    measured = stored(_measured(docs), "measures")
    good = bounded_sample(marked.where("quality = 1"), "quality", sample_docs, F.col("doc_id"))
    good = _matrix(measured.join(F.broadcast(good.select("doc_id")), "doc_id").select("found").toArrow()["found"])
    start = bounded_sample(measured.withColumn("all", F.lit(0)), "all", 2 * sample_docs, F.col("doc_id"))
    start = _matrix(start.select("found").toArrow()["found"])
    if not len(good) or not len(start):
        return QualityModel(np.zeros((MEASURES, 1)), np.zeros((MEASURES, 2)), 1.0)
    return learn(good, start, measured, prior)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with the column ``quality_score``: 0.5 or more for a good text.

    Only the text counts; null counts as empty, and rows that repeat a text
    get the same score.  All other columns stay, but a ``quality_score`` that
    ``docs`` has already is replaced.  An empty table gives an empty result.
    """
    kept = docs.drop("quality_score")
    schema = StructType([*kept.schema.fields, StructField("quality_score", DoubleType())])
    at = kept.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(at)):
                scores = model.scores(measures(block))
                rows = batch.slice(block.first, len(scores))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(scores)], [*rows.schema.names, "quality_score"])

    return kept.mapInArrow(run, schema)


def document_quality(spark: SparkSession, folder: str, folds: int = 3) -> DataFrame:
    """The quality of every document of the folder, learnt from its ``labels`` table.

    Documents of fold 1 are held out: their labels are not used.  Returns
    ``doc_id, held_out, score, predicted``.
    """
    docs, labels = read_documents(spark, folder), read_labels(spark, folder)
    model = fit(docs, labels.where(fold(F.col("doc_id"), folds) != 1))
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id",
        (fold(F.col("doc_id"), folds) == 1).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )
