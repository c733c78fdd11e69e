"""Secret scanning of file versions through an incremental ledger of blobs.

A blob is a distinct text, addressed by its SHA-256; many paths and versions
can hold the same one.  The ledger records every (blob, rule version) pair
that has been scanned and what was found.  A scan reads only blobs with pairs
that are missing from it, and findings are joined back to all paths.
Everything runs on Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.llm.tables import read_documents, stored
from depotlens.sources.sinks import new_location

LEDGER_SCHEMA = (
    "blob binary, rule string, version int, spans array<struct<start:int,rank:int,stop:int,kind:string>>"
)


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``min_chars`` characters.

    Matches are leftmost and do not overlap.  ``screen`` is a pattern that
    every text with a finding matches; other texts are not searched further.
    Raise ``version`` with every change, so that blobs are scanned again for
    this rule alone.
    """

    kind: str
    pattern: str
    group: int
    min_chars: int
    screen: str
    version: int = 1


ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""

# The credential kinds that are looked for, in the order in which ties are listed.
RULES = (
    Rule("assign", ASSIGNED + "([A-Za-z0-9+/_.=-]+)", 2, 8, ASSIGNED + "[A-Za-z0-9+/_.=-]{8}"),
    Rule("access", "AKIA[A-Z0-9]+", 0, 16, "AKIA[A-Z0-9]{12}"),
    Rule("hex", "[0-9a-f]+", 0, 32, "[0-9a-f]{32}"),
)


def rule_spans(text: Column, rule: Rule, rank: int) -> Column:
    """The rule's matches in ``text`` as structs of code-point offsets.

    Splitting at the pattern gives the text between the matches, so the
    lengths of both, summed up alternately, give every match's offset.
    """
    pattern = F.lit(rule.pattern)
    between = F.split(text, rule.pattern, -1)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    pairs = F.arrays_zip(between.alias("gap"), matches.alias("hit"))
    none = F.array().cast("array<struct<start:int,rank:int,stop:int,kind:string>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.char_length(pair["gap"])
        stop = begin + F.coalesce(F.char_length(pair["hit"]), F.lit(0))
        value = F.regexp_extract(pair["hit"], rule.pattern, rule.group)
        span = F.struct(
            begin.alias("start"), F.lit(rank).alias("rank"), stop.alias("stop"),
            F.lit(rule.kind).alias("kind"),
        )
        found = F.when(
            F.char_length(value) >= rule.min_chars, F.concat(state["spans"], F.array(span))
        ).otherwise(state["spans"])
        return F.struct(stop.alias("at"), found.alias("spans"))

    every = F.aggregate(pairs, start, step, lambda state: state["spans"])
    return F.when(text.rlike(rule.screen), every).otherwise(none)


def scan(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan the blobs of ``docs`` that ``ledger`` lacks, and return every row's findings.

    ``ledger`` is the folder of the ledger table; it is created on first use
    and appended to.  A null text counts as empty and has no findings.  Rows
    that repeat a text share its findings, whatever their ``doc_id``; an empty
    table gives an empty result, and other columns are ignored.

    Returns ``doc_id, spans``: an array of ``start, rank, stop, kind`` sorted
    by start and then by the order of the rules; offsets count code points,
    and ``stop`` is exclusive.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("blob"), text.alias("text"))
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(ledger)
    seen = spark.read.schema(LEDGER_SCHEMA).parquet(ledger)

    wanted = F.array(*[F.concat_ws("/", F.lit(r.kind), F.lit(r.version)) for r in rules])
    done = (
        seen.groupBy("blob")
        .agg(F.collect_set(F.concat_ws("/", "rule", "version")).alias("done"))
        .where(F.size(F.array_intersect("done", wanted)) > 0)
    )
    blobs = rows.groupBy("blob").agg(F.first("text").alias("text")).join(done, "blob", "left")
    missing = F.array_except(wanted, F.coalesce("done", F.array().cast("array<string>")))
    scanned = [
        F.when(
            F.array_contains(missing, f"{r.kind}/{r.version}"),
            F.struct(
                F.lit(r.kind).alias("rule"), F.lit(r.version).alias("version"),
                rule_spans(F.col("text"), r, k).alias("spans"),
            ),
        )
        for k, r in enumerate(rules)
    ]
    fresh = blobs.select("blob", F.explode(F.array_compact(F.array(*scanned))).alias("s"))
    fresh.select("blob", "s.*").write.mode("append").parquet(ledger)

    current = reduce(
        Column.__or__, [(F.col("rule") == r.kind) & (F.col("version") == r.version) for r in rules]
    )
    findings = (
        spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
        .where(current & (F.size("spans") > 0))
        .groupBy("blob")
        .agg(F.array_sort(F.flatten(F.collect_set("spans"))).alias("spans"))
    )
    none = F.array().cast("array<struct<start:int,rank:int,stop:int,kind:string>>")
    found = rows.select("doc_id", "blob").join(stored(findings, "findings"), "blob", "left")
    return found.select("doc_id", F.coalesce("spans", none).alias("spans"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document of the folder, starting from an empty ledger.

    Returns ``doc_id``, the number of findings of each kind, ``spans`` as
    ``kind:start:stop`` joined by commas, and the SHA-256 of that list.
    """
    found = scan(read_documents(spark, folder), new_location(spark, "secret-ledger"))
    listed = F.array_join(
        F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ","
    )
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, r.kind))).cast("bigint").alias(f"n_{r.kind}")
        for r in RULES
    ]
    return found.select("doc_id", *counts, F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))
