"""Near-duplicate groups by an exact Jaccard join on word shingles.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least ``similarity``; a class holds all documents that links
connect.  Shingles get one global order, common ones last.  In that order two
linked sets share a shingle among their first few, their prefixes, so only
those are joined, and documents with the same prefix and set size go through
the join as one group.  Group pairs whose matches within the prefixes rule
out a link are dropped; the others are expanded to their members, whose whole
sets are compared.  A sketch of each whole set, which bounds how much two sets
can share, keeps most pairs of merely similar documents out of the join.

A class of n similar documents has up to n * n links, of which n connect it.
So each group is first compared with two of the groups that may be linked with
it; afterwards all remaining pairs are compared whose documents
are not in the same class yet.  No link between different classes is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotlens.llm.components import components
from depotlens.llm.membership import hash_filter
from depotlens.llm.tables import read_documents, stored
from depotlens.llm.words import Block, blocks, mix

SHINGLE_WORDS = 5
COUNTER_BITS = 20
SKETCH_WORDS = 16
SIGNATURES = "doc_id bigint, n int, sid bigint, gid bigint, p int, last bigint, sketch array<bigint>"
PREFIXES = "gid bigint, prefix array<bigint>"


def common_classes(texts: DataFrame) -> np.ndarray:
    """How common the shingles of each hash range are: 0 for most, more for ranges with common ones.

    Occurrences are counted in ``2**COUNTER_BITS`` ranges, whatever the size
    of the corpus; a range that holds far more than the average holds a
    common shingle.
    """
    pieces, size = 64, (1 << COUNTER_BITS) // 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for block in blocks(batch.column(0), lower=True):
                hashes, _ = block.shingles(SHINGLE_WORDS)
                ranges = (hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)
                counts += np.bincount(ranges, minlength=len(counts))
        if counts.any():
            yield _batch(piece=np.arange(pieces), counts=[c.tobytes() for c in counts.reshape(pieces, size)])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_py(), np.int64) for c in table["counts"])
        return pa.table({"piece": table["piece"][:1], "counts": [total.tobytes()]})

    schema = "piece bigint, counts binary"
    total = np.zeros((pieces, size), np.int64)
    for piece, counts in texts.mapInArrow(count, schema).groupBy("piece").applyInArrow(add, schema).collect():
        total[piece] = np.frombuffer(counts, np.int64)
    usual = total.mean() + 6 * np.sqrt(total.mean()) + 1
    return np.ceil(np.log2(np.maximum(total.ravel() / usual, 1))).clip(0, 15).astype(np.uint8)


def _ranked(block: Block, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text in the global order, and each one's text number."""
    hashes, text = block.shingles(SHINGLE_WORDS)
    kind = classes[hashes >> np.uint64(64 - COUNTER_BITS)].astype(np.uint64)
    rank = (kind << np.uint64(59)) | (hashes & np.uint64((1 << 59) - 1))
    order = np.lexsort((rank, text))
    rank, text = rank[order], text[order]
    new = np.ones(len(rank), bool)
    new[1:] = (rank[1:] != rank[:-1]) | (text[1:] != text[:-1])
    return rank[new], text[new]


def _set_hashes(rank: np.ndarray, starts: np.ndarray, sizes: np.ndarray, salt: int) -> np.ndarray:
    """One hash for each set ``rank[start:next start]`` together with its size."""
    sums = np.add.reduceat(mix(rank + np.uint64(salt)), starts) if len(starts) else rank[:0]
    return mix(sums + sizes.astype(np.uint64)).view(np.int64)


def near_duplicates(docs: DataFrame, similarity: int = 80) -> DataFrame:
    """The class of every row of ``docs`` under links of at least ``similarity`` percent.

    A-Z count as lower case, and words are separated by ASCII white space.  A
    text with fewer than five words is one shingle; a text without words, or
    null, has none and is linked with nothing.  Equal sets are always linked,
    so repeated rows share a class.  Rows without a ``doc_id`` link others but
    never name a class, unless all its rows lack one.  Other columns are
    ignored; an empty table gives an empty result.

    Returns ``doc_id, n_shingles, component_id``: the size of the row's set
    and the smallest ``doc_id`` of its class.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    spark = docs.sparkSession
    classes = spark.sparkContext.broadcast(common_classes(rows.select("text")))

    def sign(schema: str) -> DataFrame:
        columns = [c.split()[0] for c in schema.split(", ")]

        def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in blocks(batch.column(1), lower=True):
                    yield _signatures(block, batch.column(0), classes.value, similarity).select(columns)

        return rows.mapInArrow(signatures, schema)

    signed = stored(sign(SIGNATURES), "signatures")
    members = stored(
        signed.where("n > 0").groupBy("gid", "sid").agg(F.min("doc_id").alias("doc_id")), "members"
    )
    groups = signed.where("n > 0").groupBy("gid").agg(
        *[F.first(c).alias(c) for c in ("n", "p", "last")],
        F.when(F.min("sid") == F.max("sid"), F.first("sketch")).alias("sketch"),
    )
    sizes = stored(groups, "groups")

    # Prefixes are as large as a fifth of all shingles: they are made anew here instead of being stored.
    shared = Window.partitionBy("shingle")
    prefixes = sign(PREFIXES).where(F.size("prefix") > 0).groupBy("gid").agg(F.first("prefix").alias("prefix"))
    postings = prefixes.select("gid", F.explode("prefix").alias("shingle"))
    shuffled = shared.orderBy(F.xxhash64("shingle", "gid"), "gid")
    ends = postings.select(
        "*", F.min("gid").over(shared).alias("low"), F.max("gid").over(shared).alias("high"),
        F.lead("gid").over(shuffled).alias("next"),
    )
    postings = stored(ends.where("low < high"), "postings")

    def compare(pairs: DataFrame) -> DataFrame:
        return _linked(pairs, rows, classes, similarity)

    # For every shingle, a group with the first, the last and some other group that share it.
    outer = postings.select("gid", F.explode(F.array("low", "high", "next")).alias("other")).where("gid <> other")
    pairs = outer.select(F.least("gid", "other").alias("a"), F.greatest("gid", "other").alias("b")).distinct()
    pairs = _two_each(_may_share(pairs, sizes, similarity))
    heads = members.groupBy("gid").agg(F.min("sid").alias("head"))
    head_a, head_b = heads.toDF("a", "a_head"), heads.toDF("b", "b_head")
    across = pairs.join(head_a, "a").join(head_b, "b").select(F.col("a_head").alias("a"), F.col("b_head").alias("b"))
    within = members.join(heads, "gid").where("sid <> head").select(F.col("head").alias("a"), F.col("sid").alias("b"))
    links = compare(across.union(within))

    # All pairs that are not in one class yet.
    named = stored(
        members.join(components(links).withColumnRenamed("node", "sid"), "sid", "left").select(
            "gid", "sid", F.coalesce("component", "sid").alias("class")
        ),
        "classes",
    )
    spans = named.groupBy("gid").agg(F.min("class").alias("least"), F.max("class").alias("most"))
    open_ = postings.select("gid", "shingle").join(spans, "gid").select(
        "*", F.min("least").over(shared).alias("low"), F.max("most").over(shared).alias("high")
    )
    open_ = stored(open_.where("low < high").drop("low", "high").join(sizes.select("gid", "n"), "gid"), "open")
    a, b = open_.alias("a"), open_.alias("b")
    apart = F.expr("a.gid < b.gid and (a.least <> b.least or a.most <> b.most or a.least <> a.most)")
    alike = (F.least("a.n", "b.n") * 100) >= (F.greatest("a.n", "b.n") * similarity)
    pairs = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & apart & alike)
    pairs = _possible(pairs.select(F.col("a.gid").alias("a"), F.col("b.gid").alias("b")), sizes, similarity)
    mixed = spans.where("least < most").select(F.col("gid").alias("a"), F.col("gid").alias("b"))
    left, right = named.toDF("a", "a_sid", "a_class"), named.toDF("b", "b_sid", "b_class")
    rest = pairs.union(mixed).join(left, "a").join(right, "b").where("a_class <> b_class")
    rest = rest.select(F.least("a_sid", "b_sid").alias("a"), F.greatest("a_sid", "b_sid").alias("b")).distinct()
    classes_ = components(links.union(compare(rest))).withColumnRenamed("node", "sid")

    named = stored(
        members.join(classes_, "sid", "left").select(
            "sid", "doc_id", F.coalesce("component", "sid").alias("class")
        ),
        "classes",
    )
    first = named.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    ids = stored(named.select("sid", "class").distinct().join(first, "class").select("sid", "component_id"), "ids")
    return signed.select("doc_id", "n", "sid").join(ids, "sid", "left").select(
        "doc_id",
        F.col("n").cast("bigint").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def _signatures(block: Block, ids: pa.Array, classes: np.ndarray, similarity: int) -> pa.RecordBatch:
    rank, text = _ranked(block, classes)
    texts = len(block.bounds) - 1
    n = np.bincount(text, minlength=texts)
    start = np.concatenate([[0], np.cumsum(n)])
    some = np.flatnonzero(n)
    p = n - -(-n * similarity // 100) + 1
    p[n == 0] = 0
    first = np.arange(len(rank)) - start[text] < p[text]
    prefix = rank[first]
    bounds = np.concatenate([[0], np.cumsum(p)])
    sid, gid, last = (np.zeros(texts, np.int64) for _ in range(3))
    # A text without shingles gets a value of its own, so that no join gathers such texts.
    sid[:] = mix(np.arange(texts, dtype=np.uint64) + block.words.sum(dtype=np.uint64)).view(np.int64)
    sid[some] = _set_hashes(rank, start[some], n[some], 1)
    gid[some] = _set_hashes(prefix, bounds[some], n[some], 2)
    last[some] = prefix[bounds[some + 1] - 1].view(np.int64)
    arrays = [
        ids.slice(block.first, texts), pa.array(n, pa.int32()), pa.array(sid), pa.array(gid),
        pa.array(p, pa.int32()), pa.array(last),
        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(prefix.view(np.int64))),
        pa.ListArray.from_arrays(
            pa.array(np.arange(texts + 1, dtype=np.int32) * SKETCH_WORDS),
            pa.array(_sketches(rank, text, texts).ravel()),
        ),
    ]
    return pa.RecordBatch.from_arrays(arrays, ["doc_id", "n", "sid", "gid", "p", "last", "prefix", "sketch"])


def _sketches(rank: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """For every text, which of ``64 * SKETCH_WORDS`` hash ranges its shingles fall in, as bits."""
    filled = np.zeros((texts, 64 * SKETCH_WORDS), np.uint8)
    filled[text, mix(rank) % np.uint64(filled.shape[1])] = 1
    return np.packbits(filled, 1).view(np.int64)


def _may_share(pairs: DataFrame, sizes: DataFrame, similarity: int) -> DataFrame:
    """The pairs of groups whose sketches allow a link.

    A range that only one set has shingles in holds a shingle that the other
    lacks.  Groups of several sets have no sketch and are always let through.
    """
    a, b = (sizes.select(F.col("gid").alias(x), F.struct("n", "sketch").alias(f"{x}_set")) for x in "ab")

    def shared(x: str, y: str) -> str:
        only = [f"bit_count({x}_set.sketch[{k}] & ~{y}_set.sketch[{k}])" for k in range(SKETCH_WORDS)]
        return f"{x}_set.n - ({' + '.join(only)})"

    most = f"least({shared('a', 'b')}, {shared('b', 'a')})"
    enough = f"coalesce({most} * {100 + similarity} >= (a_set.n + b_set.n) * {similarity}, true)"
    return pairs.join(a, "a").join(b, "b").where(enough).select("a", "b")


def _two_each(pairs: DataFrame) -> DataFrame:
    """For every group its first partner in ``pairs`` and one chosen by a hash."""
    both = pairs.select("a", "b").union(pairs.select("b", "a"))
    some = both.groupBy("a").agg(F.min("b").alias("first"), F.max_by("b", F.xxhash64("a", "b")).alias("other"))
    some = some.select("a", F.explode(F.array("first", "other")).alias("b"))
    return some.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _possible(pairs: DataFrame, sizes: DataFrame, similarity: int) -> DataFrame:
    """The distinct pairs whose matches so far still allow a link.

    ``pairs`` has one row per shingle that two prefixes share.  Up to the end
    of the prefix that ends first, those are all shingles the sets share, so
    the overlap is at most their number plus the rest of that prefix's set.
    """
    matches = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("matches"))
    ends = sizes.select("gid", "n", "p", "last")
    a, b = ends.toDF("a", "a_n", "a_p", "a_last"), ends.toDF("b", "b_n", "b_p", "b_last")
    rest = F.when(F.col("a_last") <= F.col("b_last"), F.expr("a_n - a_p")).otherwise(F.expr("b_n - b_p"))
    most = F.least(F.col("matches") + rest, "a_n", "b_n")
    enough = most * (100 + similarity) >= (F.col("a_n") + F.col("b_n")) * similarity
    return _may_share(matches.join(a, "a").join(b, "b").where(enough).select("a", "b"), sizes, similarity)


def _linked(pairs: DataFrame, rows: DataFrame, classes, similarity: int) -> DataFrame:
    """The pairs of ``pairs`` (set hashes ``a`` and ``b``) whose whole sets are similar enough."""
    pairs = stored(pairs, "pairs")
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("sid")).distinct(), "wanted")
    chosen = hash_filter(wanted, "sid")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0), lower=True):
                rank, text = _ranked(block, classes.value)
                n = np.bincount(text, minlength=len(block.bounds) - 1)
                start = np.concatenate([[0], np.cumsum(n)])
                some = np.flatnonzero(n)
                sid, at = np.unique(_set_hashes(rank, start[some], n[some], 1), return_index=True)
                at = some[at]
                keep = chosen.holds(sid)
                values = [rank[start[i] : start[i + 1]].tobytes() for i in at[keep].tolist()]
                yield _batch(sid=sid[keep], shingles=pa.array(values, pa.binary()))

    found = rows.select("text").mapInArrow(sets, "sid bigint, shingles binary")
    whole = found.join(wanted, "sid", "left_semi").groupBy("sid").agg(F.first("shingles").alias("shingles"))
    whole = stored(whole, "sets")

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                keep.append(100 * both >= similarity * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    first, second = whole.toDF("a", "x"), whole.toDF("b", "y")
    both = pairs.join(first, "a").join(second, "b").select("a", "b", "x", "y")
    return stored(both.mapInArrow(similar, "a bigint, b bigint"), "links")


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document of the folder, at 80 percent similarity."""
    return near_duplicates(read_documents(spark, folder))
