"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts: for up to ``ORDER`` bytes before a
byte, how often each byte followed them in known texts.  A byte is coded with
the longest context that was seen; one that never followed it costs an escape
to the next shorter context.  The counts are frozen after training, so the
code length of a text is exact and the same wherever the text stands.  The
language that codes the text in the fewest bits is its language.

Contexts start anew at every word.  A word then always costs the same, and
each different word of a batch is coded once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.llm.tables import bounded_sample, fold, read_documents
from depotlens.llm.words import Block, blocks

ORDER = 4
SAMPLE_DOCS = 1500
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """The context trees of all languages over one sorted list of byte sequences.

    A sequence of up to ``ORDER + 1`` bytes is one integer, its last byte
    lowest.  ``bits`` is what the last byte costs after the others, escapes
    included, and ``escape`` what leaving the whole sequence as a context
    costs; both have a column for each language.
    """

    languages: list[str]
    sequences: np.ndarray
    bits: np.ndarray
    escape: np.ndarray


def _letter(data: np.ndarray) -> np.ndarray:
    return ((data >= 97) & (data <= 122)) | (data >= 128)


def _sequences(block: Block, words: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of some words, each with the ``order`` bytes before it, and each one's word.

    A word is coded with the space after it, and the space before it is context.
    """
    length = block.stop[words] - block.start[words]
    size = length + 2
    begin = np.cumsum(size) - size
    text = np.full(size.sum(), 32, np.uint64)
    within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    text[np.repeat(begin + 1, length) + within] = block.data[np.repeat(block.start[words], length) + within]
    place = np.arange(len(text)) - np.repeat(begin, size)
    found = text.copy()
    for back in range(1, order + 1):
        reach = np.flatnonzero(place >= back)
        found[reach] |= text[reach - back] << np.uint64(8 * back)
    coded = place > 0
    return found[coded].astype(np.int64), np.repeat(np.arange(len(words)), size)[coded]


def _shorter(sequences: np.ndarray) -> np.ndarray:
    """The sequences without their first byte."""
    out = np.zeros_like(sequences)
    for bytes_ in range(1, ORDER + 1):
        longer = sequences >> (8 * bytes_) > 0
        out[longer] = sequences[longer] & ((1 << (8 * bytes_)) - 1)
    return out


def _lookup(model: LanguageModel, sequences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.searchsorted(model.sequences, sequences).clip(0, len(model.sequences) - 1)
    return place, model.sequences[place] == sequences


def word_bits(block: Block, words: np.ndarray, model: LanguageModel) -> np.ndarray:
    """The code length of some words of the block in each language."""
    sequences, word = _sequences(block, words, ORDER)
    bits = np.zeros((len(words), len(model.languages)))
    while len(sequences):
        place, known = _lookup(model, sequences)
        for k in range(bits.shape[1]):
            bits[:, k] += np.bincount(word[known], model.bits[place[known], k], len(words))
        sequences, word = sequences[~known], word[~known]
        place, seen = _lookup(model, sequences >> 8)
        for k in range(bits.shape[1]):
            bits[:, k] += np.bincount(word[seen], model.escape[place[seen], k], len(words))
        sequences = _shorter(sequences)
        # No language knows the byte at all.
        bits += 8.0 * np.bincount(word[sequences == 0], minlength=len(words))[:, None]
        sequences, word = sequences[sequences > 0], word[sequences > 0]
    return bits


def build(languages: list[str], sequences: np.ndarray, counts: np.ndarray) -> LanguageModel:
    """Freeze the trees: ``counts`` has a row for each of the sorted sequences and a column for each language."""
    context = sequences >> 8
    kinds, group = np.unique(context, return_inverse=True)
    total = np.zeros((len(kinds), len(languages)))
    distinct = np.zeros_like(total)
    np.add.at(total, group, counts)
    np.add.at(distinct, group, counts > 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        leave = np.where(distinct > 0, np.log2((total + distinct) / distinct), 0.0)
        bits = np.log2((total + distinct)[group] / counts)
    escape = np.zeros_like(total, shape=(len(sequences), len(languages)))
    place = np.searchsorted(kinds, sequences).clip(0, len(kinds) - 1)
    is_context = kinds[place] == sequences
    escape[is_context] = leave[place[is_context]]
    # A byte that a language never saw after a context costs an escape and its bits after the shorter one.
    shorter = _shorter(sequences)
    parent = np.searchsorted(sequences, shorter).clip(0, len(sequences) - 1)
    for length in range(1, ORDER + 2):
        rows = np.flatnonzero((sequences >> (8 * (length - 1)) > 0) & (sequences >> (8 * length) == 0))
        below = np.where((shorter[rows] > 0)[:, None], bits[parent[rows]], 8.0)
        bits[rows] = np.where(counts[rows] > 0, bits[rows], leave[group[rows]] + below)
    return LanguageModel(languages, sequences, bits, escape)


def fit(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel | None:
    """Count the contexts of about ``sample_docs`` texts of each value of ``lang``.

    The texts are chosen by a hash of their ID; rows without a language are
    left out.  Without any there is no model.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).dictionary_encode()
            codes = names.indices.to_numpy()
            for block in blocks(batch.column(1), lower=True, in_word=_letter):
                sequences, word = _sequences(block, np.arange(len(block.words)), ORDER)
                row = np.searchsorted(block.bounds, np.arange(len(block.words)), "right") - 1
                lang = codes[block.first + row][word]
                for code in np.unique(lang):
                    found = sequences[lang == code]
                    every = [found & ((1 << (8 * k)) - 1) for k in range(1, ORDER + 1)]
                    every = [found] + [s[found >> (8 * k) > 0] for k, s in enumerate(every, 1)]
                    kinds, counts = np.unique(np.concatenate(every), return_counts=True)
                    name = pa.array([names.dictionary[int(code)].as_py()] * len(kinds), pa.string())
                    yield pa.RecordBatch.from_arrays([name, pa.array(kinds), pa.array(counts)], ["lang", "sequence", "n"])

    sample = bounded_sample(docs.select("lang", "text", "doc_id"), "lang", sample_docs, F.col("doc_id"))
    counted = sample.select("lang", "text").mapInArrow(run, "lang string, sequence bigint, n bigint")
    table = counted.groupBy("lang", "sequence").agg(F.sum("n").alias("n")).toArrow()
    if not table.num_rows:
        return None
    languages = sorted(set(table["lang"].to_pylist()))
    sequences, row = np.unique(table["sequence"].to_numpy(), return_inverse=True)
    counts = np.zeros((len(sequences), len(languages)))
    column = np.searchsorted(languages, table["lang"].to_pylist())
    counts[row, column] = table["n"].to_numpy()
    return build(languages, sequences, counts)


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The language of every row of ``docs``.

    Only the text counts.  A null text, one without a letter, and every text
    without a model have the language ``UNKNOWN`` with the score 0; a tie goes
    to the first name in the alphabet.  Rows that repeat a text get the same
    result, other columns are ignored, and an empty table gives an empty one.

    Returns ``doc_id, lang_pred, score``: the score is the probability of the
    language given the text, if all languages are equally likely beforehand.
    """
    text = F.col("text").cast("string")
    rows = docs.select("doc_id", text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            lettered = batch.column(2).to_numpy(zero_copy_only=False)
            if model is None:
                yield _named(batch.column(0), np.zeros(len(lettered), int), [UNKNOWN], np.zeros(len(lettered)))
                continue
            for block in blocks(batch.column(1), lower=True, in_word=_letter):
                texts = len(block.bounds) - 1
                _, first, which = np.unique(block.words, return_index=True, return_inverse=True)
                each = word_bits(block, first, model)
                text = np.repeat(np.arange(texts), np.diff(block.bounds))
                bits = np.stack([np.bincount(text, column[which], texts) for column in each.T], 1)
                best = bits.argmin(1)
                odds = np.exp2((bits.min(1)[:, None] - bits).clip(-1000, 0)).sum(1)
                rows = slice(block.first, block.first + texts)
                known = lettered[rows]
                names = [*model.languages, UNKNOWN]
                yield _named(
                    batch.column(0).slice(block.first, texts),
                    np.where(known, best, len(model.languages)), names, np.where(known, 1 / odds, 0.0),
                )

    return rows.mapInArrow(run, "doc_id bigint, lang_pred string, score double")


def _named(ids: pa.Array, which: np.ndarray, names: list[str], scores: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(names, pa.string()).take(pa.array(which)), pa.array(scores)], ["doc_id", "lang_pred", "score"]
    )


def document_languages(spark: SparkSession, folder: str, folds: int = 4) -> DataFrame:
    """The language of every document of the folder, learnt from those with a known one.

    Documents of fold 2 are held out.  Returns ``doc_id, held_out, lang_pred, score``.
    """
    docs = read_documents(spark, folder)
    found = identify(docs, fit(docs.where(fold(F.col("doc_id"), folds) != 2)))
    return found.select("doc_id", (fold(F.col("doc_id"), folds) == 2).alias("held_out"), "lang_pred", "score")
