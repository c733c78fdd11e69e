"""Packing of tokenised documents into training sequences by harmonic classes.

Class k holds the documents of which k fit into a sequence but k + 1 may not,
and a sequence of that class takes exactly k of them, whole.  Every worker
fills its own sequences, without a shuffle and without knowing other workers'
documents.  The gaps that whole documents leave are filled by documents that
have to be cut anyway because they are longer than a sequence, and once many
gaps wait, by the next documents, whole where one fits.  What a worker has
left at its end is laid end to end, so it needs no padding.
"""

from __future__ import annotations

import os
import zlib
from array import array
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.llm.tables import read_documents

END_ID = 1
WORDS_KEPT = 300_000
# So many sequences of a worker may wait for a long document to fill their gaps.
OPEN_SEQUENCES = 64
LAST_LETTER = "\u00ff"
TAIL = b".,;:!?$%&*#"
PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint,"
    " sequence_id bigint, offset bigint"
)
COLUMNS = [c.split()[0] for c in PIECE_SCHEMA.split(",")]
_gap = itemgetter(0)


class WordTokens:
    """Token IDs of texts, as little-endian 32-bit integers, word by word.

    The tokenizer must lower-case, take a run of letters as one piece, normalise
    those up to ``LAST_LETTER`` one by one, and neither join text across ASCII
    white space nor join a letter with the punctuation in ``TAIL`` after it.
    Words recur, so a worker keeps the IDs of some
    ``WORDS_KEPT`` distinct words: once half as many have been met, those not met
    again before the next half are forgotten.  A new word that differs from a
    known one by such punctuation only is put together from its parts.

    Sent as a broadcast, it is only a path; every worker loads the tokenizer
    once and drops it with its words when it starts on a job that needs neither.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        # Spark runs a task on every core; the tokenizer's own threads would only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.path = path
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.letters = self.tokenizer.model, _letters(self.tokenizer)
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def __reduce__(self):
        return WordTokens, (self.path,)

    def encode(self, texts: pa.Array) -> list[bytes]:
        # The names of special tokens are matched before lower-casing.
        lowered = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        documents = pc.ascii_split_whitespace(lowered)
        words = documents.flatten().dictionary_encode()
        distinct = words.dictionary.cast(pa.large_binary()).to_pylist()
        parts = {word: _parts(word) for word in self._unknown(set(distinct))}
        self._learn(self._unknown({p for pair in parts.values() for p in pair}))
        ids = self.known.__getitem__
        self.known.update((w, b"".join(map(ids, p))) for w, p in parts.items() if len(p) > 1)
        coded = pa.array(map(ids, distinct), pa.large_binary()).take(words.indices)
        if len(self.known) > WORDS_KEPT // 2:
            self.older, self.known = self.known, {}
        _, offsets, data = coded.buffers()
        bounds = np.frombuffer(offsets, np.int64)[documents.offsets.to_numpy()]
        data = memoryview(data or b"")
        return [bytes(data[i:j]) for i, j in zip(bounds.tolist(), bounds[1:].tolist())]

    def _unknown(self, words: set[bytes]) -> set[bytes]:
        """The words whose IDs are not kept; those of the others are kept for longer."""
        words = words.difference(self.known)
        self.known.update((w, self.older[w]) for w in self.older.keys() & words)
        return words.difference(self.known)

    def _learn(self, words: set[bytes]) -> None:
        # Normalising and splitting take most of the tokenizer's time; for plain letters their result is known.
        others = []
        for word in words:
            text = word.decode()
            if text.isalpha() and max(text) <= LAST_LETTER:
                tokens = self.model.tokenize(text.translate(self.letters))
                self.known[word] = array("I", [t.id for t in tokens]).tobytes()
            else:
                others.append(word)
        coded = self.tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)
        self.known.update(zip(others, (array("I", e.ids).tobytes() for e in coded)))


def _letters(tokenizer) -> dict[int, str]:
    """How the tokenizer's model sees each letter up to ``LAST_LETTER``."""
    letters = [c for c in map(chr, range(ord(LAST_LETTER) + 1)) if c.isalpha()]
    seen = (tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(c)) for c in letters)
    return {ord(c): "".join(piece for piece, _ in pieces) for c, pieces in zip(letters, seen)}


def _parts(word: bytes) -> tuple[bytes, ...]:
    bare = word.rstrip(TAIL)
    if 0 < len(bare) < len(word) and bare.decode()[-1].isalpha():
        return bare, word[len(bare) :]
    return (word,)


def sequence_lengths(tokens: int, capacity: int) -> list[int]:
    """Lengths that hold ``tokens`` without padding: full sequences, then one halving of the capacity each at most."""
    lengths = [capacity] * (tokens // capacity)
    size, rest = capacity // 2, tokens % capacity
    while rest:
        if size <= rest:
            lengths.append(size)
            rest -= size
        size //= 2
    return lengths


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Cut every document of ``docs`` into pieces and place them in sequences.

    A document's IDs are those of its text plus the end marker ``END_ID``; a
    null text counts as empty, so every row has at least one token.  Each ID
    lies in exactly one piece.  A sequence holds up to ``capacity`` IDs (a power
    of two) and lacks less than half a percent of them, or it holds a smaller
    power of two.  A text of any length is cut without being copied whole.
    Repeated rows are packed each on their own; an empty table gives no pieces;
    other columns are ignored.

    Returns one row per piece: ``doc_id``, ``start`` (the document's IDs
    before it), ``length``, ``ids_crc32`` (of the IDs as little-endian 32-bit
    integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    dealt = rows.select("doc_id", "text", F.spark_partition_id().alias("worker"))

    tokens = docs.sparkSession.sparkContext.broadcast(WordTokens(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_worker(batches, tokens.value, capacity)

    return dealt.mapInArrow(run, PIECE_SCHEMA)


def _pack_worker(batches, tokens: WordTokens, capacity: int) -> Iterator[pa.RecordBatch]:
    packer, end = None, END_ID.to_bytes(4, "little")
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            ids, texts, workers = batch.slice(at, 1000).columns
            packer = packer or Packer(capacity, workers[0].as_py() << 40)
            for doc_id, coded in zip(ids.to_pylist(), tokens.encode(texts)):
                packer.add(doc_id, coded + end)
            yield packer.taken()
    if packer:
        packer.finish()
        yield packer.taken()


class Packer:
    """The sequences of one worker, numbered from ``first``.

    A piece is a document's ID, the number of its tokens before the piece, the
    piece's tokens as bytes, and the document's number of tokens.
    """

    def __init__(self, capacity: int, first: int = 0):
        self.capacity, self.next = capacity, first
        self.spare = max(1, capacity // 256)
        self.classes: dict[int, list[tuple]] = defaultdict(list)
        # Sequences with a gap, the smallest gap first.
        self.open: list[tuple[int, list[tuple]]] = []
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, coded: bytes) -> None:
        start, total = 0, len(coded) // 4
        while total - start > self.capacity or len(self.open) > OPEN_SEQUENCES:
            left = total - start
            at = bisect_left(self.open, left, key=_gap)
            if at < len(self.open):
                gap, pieces = self.open.pop(at)
                self._close(gap - left, [*pieces, (doc_id, start, coded[4 * start :], total)])
                return
            gap, pieces = self.open.pop() if self.open else (self.capacity, [])
            # The end marker never stands alone.
            size = gap - 1 if left - gap == 1 else gap
            self._close(gap - size, [*pieces, (doc_id, start, coded[4 * start : 4 * (start + size)], total)])
            start += size
        count = self.capacity // (total - start)
        group = self.classes[count]
        group.append((doc_id, start, coded[4 * start :], total))
        if len(group) == count:
            del self.classes[count]
            self._close(self.capacity - sum(len(p[2]) for p in group) // 4, group)

    def finish(self) -> None:
        """Lay the pieces of all unfinished sequences end to end."""
        groups = [*(pieces for _, pieces in self.open), *self.classes.values()]
        pieces = [p for group in groups for p in group][::-1]
        self.open, self.classes = [], defaultdict(list)
        for length in sequence_lengths(sum(len(p[2]) for p in pieces) // 4, self.capacity):
            sequence = []
            while length:
                doc_id, start, coded, total = pieces.pop()
                size = min(length, len(coded) // 4)
                sequence.append((doc_id, start, coded[: 4 * size], total))
                if 4 * size < len(coded):
                    pieces.append((doc_id, start + size, coded[4 * size :], total))
                length -= size
            self._write(sequence)

    def taken(self) -> pa.RecordBatch:
        """The finished pieces since the last call."""
        rows, self.rows = self.rows, []
        columns = zip(*rows) if rows else [[]] * len(COLUMNS)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], COLUMNS)

    def _close(self, gap: int, pieces: list[tuple]) -> None:
        if gap > self.spare:
            insort(self.open, (gap, pieces), key=_gap)
        else:
            self._write(pieces)

    def _write(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, coded, total in pieces:
            size = len(coded) // 4
            self.rows.append((doc_id, start, size, zlib.crc32(coded), total, self.next, offset))
            offset += size
        self.next += 1


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_path: str | None = None
) -> DataFrame:
    """All documents of the folder packed into sequences of at most 2048 tokens.

    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in the folder that
    the environment variable ``TOKENIZER_DIR`` names; every executor must be
    able to read it.
    """
    return pack(read_documents(spark, folder), tokenizer_path or default_tokenizer())


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
