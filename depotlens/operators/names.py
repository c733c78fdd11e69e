"""Names that are nearly the same, found without comparing every name with every other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ["customer", "rider", "area", "station"]
MIN_LENGTH = 5
MAX_DISTANCE = 2
# Up to this length names meet by deletion variants, of which there are about
# half the square of the length; from LONG_FROM on by thirds.  The lengths of a
# pair differ by at most two, so the ranges overlap by two.
SHORT_TO = 34
LONG_FROM = SHORT_TO - 1


def name_counts(o: DataFrame, fields: list[str] = FIELDS) -> DataFrame:
    """The distinct names of each column with their numbers of rows: ``field, name, rows``."""
    cells = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("name")) for f in fields])
    return (
        o.select(F.inline(cells)).where("name is not null").groupBy("field", "name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _variants(name: Column) -> Column:
    """``name`` with up to two characters deleted; names within distance 2 have one in common."""
    def part(first: Column, last: Column) -> Column:
        return F.substring(name, first, last - first + 1)

    length = F.length(name)
    once = F.transform(F.sequence(F.lit(1), length), lambda i: F.concat(part(F.lit(1), i - 1), part(i + 1, length)))
    # Each pair of places once, the first one before the last character.
    twice = F.transform(F.sequence(F.lit(1), length - 1), lambda i: F.transform(
        F.sequence(i + 1, length),
        lambda j: F.concat(part(F.lit(1), i - 1), part(i + 1, j - 1), part(j + 1, length)),
    ))
    return F.array_distinct(F.concat(F.array(name), once, F.flatten(twice)))


def _thirds(name: Column) -> Column:
    """Keys of which two long names within distance 2 have one in common.

    Two edits leave one third of a name unchanged, shifted by at most two
    places.  A key holds a third's number, the length of the name it is a third
    of, and its text.  Each name gives its own thirds, and for every length up
    to two below its own all texts that could be the third of a name so long.
    """
    def key(third: int, length: Column, start: Column, size: Column) -> Column:
        return F.concat_ws("\0", F.lit(third), length, F.substring(name, start, size))

    keys = []
    for below in range(MAX_DISTANCE + 1):
        length = F.length(name) - below
        size = F.floor(length / 3).cast("int")
        for third in range(3):
            width = size if third < 2 else length - 2 * size
            for shift in range(-MAX_DISTANCE, MAX_DISTANCE + 1):
                start = size * third + 1 + shift
                keys.append(F.when(start >= 1, key(third, length, start, width)))
    return F.array_distinct(F.array_compact(F.array(*keys)))


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs of names of one column that one or two inserted, deleted or replaced characters set apart.

    ``names`` is as from ``name_counts``; names under five characters are left
    out.  ``name`` is the one on fewer rows, or on equally many the greater in
    code-point order.  Every name meets only those that share a key with it (a
    deletion variant or, for long names, an unchanged third), and the exact
    distance decides.
    """
    chosen = names.where(F.length("name") >= MIN_LENGTH)
    short, long = F.length("name") <= SHORT_TO, F.length("name") >= LONG_FROM
    keys = F.concat(F.when(short, _variants(F.col("name"))).otherwise(F.array()),
                    F.when(long, _thirds(F.col("name"))).otherwise(F.array()))
    keyed = chosen.select("field", "name", "rows", F.explode(keys).alias("key"))
    # One number as the only join key, which Spark sorts without comparing texts.
    keyed = keyed.select("field", "name", "rows", F.xxhash64("field", "key").alias("key"))
    a, b = keyed.alias("a"), keyed.alias("b")
    met = a.join(b, F.expr("a.key = b.key and a.name < b.name"))
    # -1 for names further apart, null for names of two columns whose keys have the same hash.
    close = F.when(F.col("a.field") == F.col("b.field"), F.levenshtein(F.col("a.name"), F.col("b.name"), MAX_DISTANCE))
    pairs = met.select(
        F.col("a.field").alias("field"), F.struct("a.rows", "a.name").alias("x"),
        F.struct("b.rows", "b.name").alias("y"), close.alias("distance"),
    ).where("distance > 0").distinct()
    # a.name is the smaller, so on equal counts y is the one to merge into x.
    rarer = F.col("x.rows") < F.col("y.rows")
    name, other = F.when(rarer, F.col("x")).otherwise(F.col("y")), F.when(rarer, F.col("y")).otherwise(F.col("x"))
    return pairs.select("field", "distance", name.alias("n"), other.alias("s")).select(
        "field", F.col("n.name").alias("name"), F.col("s.name").alias("similar_to"), "distance",
        F.col("n.rows").alias("name_rows"), F.col("s.rows").alias("similar_rows"),
    )
