"""Column expressions shared by every operator.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so that the expressions stay inside whole-stage code generation
and no row ever passes through a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

# Exact money and quantity values: 18 digits, 4 after the point.
AMOUNT = DecimalType(18, 4)
# Sums of AMOUNT values, as Spark widens them (precision + 10).
TOTAL = DecimalType(28, 4)

# Cell texts that the sheet reader treats as missing values.  These are the
# default missing-value markers of the pandas CSV reader, matched exactly
# and case-sensitively.
NULL_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# The Unicode white-space characters (as Java's (?U)\s): tab to carriage
# return, space, next line, no-break space, ogham space mark, en quad to hair
# space, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space.
WHITE_SPACE = "".join(
    chr(c)
    for c in [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
              0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
# Inserted before every letter that follows a non-letter other than a space, so
# that Spark's initcap, which restarts after a space, restarts at every run of letters.
_RUN_MARK = "\u0001 "
# Maximal runs of letters, and the runs in between.
_LETTER_RUNS = r"\p{L}+|\P{L}+"
# A plain decimal number: optional sign, digits with at most one point before,
# between or after them, and an optional exponent.
_PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A plain number without a digit other than 0 before its exponent.
_ZERO = r"^[+-]?[0.]+([eE]|\z)"


def col_or(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_token(c: Column | str) -> Column:
    """Null when the cell equals a missing-value token, else the cell unchanged."""
    c = col_or(c)
    return F.when(c.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of any Unicode kind."""
    return F.btrim(col_or(c), F.lit(WHITE_SPACE))


def title_case_by_runs(c: Column | str) -> Column:
    """Title-case each run of letters separately: split, ``initcap`` each run, join."""
    runs = F.regexp_extract_all(col_or(c), F.lit(_LETTER_RUNS), 0)
    return F.array_join(F.transform(runs, F.initcap), "")


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    Spark's ``initcap`` only restarts after a space.  A marker ending in a
    space is put before every letter that follows another non-letter, ``initcap``
    runs once, and the markers are removed, so ``petrol (pms)`` becomes
    ``Petrol (Pms)`` and ``ab12cd`` becomes ``Ab12Cd``.  Text that already
    holds the marker's control character takes the split-and-join path.
    """
    c = col_or(c)
    marked = F.regexp_replace(c, r"(?<=[^\p{L} ])(?=\p{L})", _RUN_MARK)
    fast = F.replace(F.initcap(marked), F.lit(_RUN_MARK), F.lit(""))
    return F.when(F.contains(c, F.lit(_RUN_MARK[0])), title_case_by_runs(c)).otherwise(fast)


def null_if_nan(c: Column | str) -> Column:
    """Null for ``Nan``, the spelled-out missing value after title-casing."""
    c = col_or(c)
    return F.when(c == "Nan", F.lit(None).cast("string")).otherwise(c)


def clean_text(c: Column | str) -> Column:
    """Trim, title-case, and turn the spelled-out missing value ``Nan`` into null.

    The input is sheet text whose missing-value tokens are already null.
    """
    return null_if_nan(title_case(strip_space(c)))


def parse_amount(c: Column | str) -> Column:
    """Exact decimal of a number text with thousands commas removed, else null.

    The decimal cast refuses a zero with a large exponent such as ``0E40``, so
    zeros are recognised by their digits.
    """
    text = F.replace(col_or(c), F.lit(","), F.lit(""))
    value = F.coalesce(text.try_cast(AMOUNT), F.when(text.rlike(_ZERO), F.lit(0).cast(AMOUNT)))
    return F.when(text.rlike(_PLAIN_NUMBER), value)


_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
_US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def parse_sheet_date(c: Column | str) -> Column:
    """Date written ``yyyy-MM-dd`` or ``M/d/yyyy``, an optional ``HH:mm:ss`` ignored.

    Surrounding white space is removed first.  A text that is not a real
    calendar date (``2025-02-30``, ``13/13/2024``) or is in another form gives
    null.  One pattern test picks the form; the date part is then cut out
    with plain string functions and checked by the strict date parser.
    """
    text = strip_space(c)
    return (
        F.when(text.rlike(_ISO_DATE), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))
        .when(text.rlike(_US_DATE), F.try_to_date(F.substring_index(text, " ", 1), "M/d/yyyy"))
    )


# A 12-hour clock: h:m:s, white space, then AM or PM in any case.  Inner runs
# of white space count as one space, so any run is allowed before AM/PM.
_CLOCK = r"(?U)^[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\s+[AaPp][Mm]\z"


def parse_clock(c: Column | str) -> Column:
    """Seconds since midnight of a 12-hour ``h:m:s AM`` clock text, else null.

    Runs of inner white space count as one space; anything before or after
    the clock, a missing second or a 24-hour time gives null.  One pattern
    test validates the form, and the fields are cut out at the colons.
    """
    text = col_or(c)
    h = F.substring_index(text, ":", 1).try_cast("int")
    m = F.substring_index(F.substring_index(text, ":", 2), ":", -1).try_cast("int")
    tail = F.substring_index(text, ":", -1)
    two_digits = F.substring(tail, 2, 1).between("0", "9")
    s = F.when(two_digits, F.substring(tail, 1, 2)).otherwise(F.substring(tail, 1, 1)).try_cast("int")
    pm = F.upper(F.substring(text, -2, 2)) == "PM"
    valid = text.rlike(_CLOCK) & h.between(1, 12) & m.between(0, 59) & s.between(0, 59)
    seconds = (h % 12 + F.when(pm, 12).otherwise(0)) * 3600 + m * 60 + s
    return F.when(valid, seconds.cast("int"))


def row_digest(columns: list[str], seed: int = 0) -> Column:
    """64-bit hash of the values of ``columns``, which tells null from every value.

    Different seeds give independent hashes of the same values.
    """
    return F.xxhash64(F.lit(seed), *[x for c in columns for x in (F.col(c).isNull(), F.col(c))])


def sum0(c: Column | str) -> Column:
    """Sum of money with null treated as 0, and 0 over no rows."""
    return F.coalesce(F.sum(col_or(c)), F.lit(0)).cast(TOTAL)


def as_double(c: Column | str) -> Column:
    return col_or(c).cast(DoubleType())


def ratio(a: Column | str, b: Column | str) -> Column:
    """``a / b`` as a double when ``b`` is above 0, else 0."""
    a, b = as_double(a), as_double(b)
    return F.when(b > 0, a / b).otherwise(F.lit(0.0))


def pct(a: Column | str, b: Column | str) -> Column:
    """``100 * a / b`` when ``b`` is above 0, else 0."""
    a, b = as_double(a), as_double(b)
    return F.when(b > 0, F.lit(100.0) * a / b).otherwise(F.lit(0.0))


def change(a: Column | str, b: Column | str) -> Column:
    """Percentage change of ``a`` over ``b``: ``pct(a - b, b)``."""
    return pct(col_or(a) - col_or(b), b)


def share(a: Column | str, b: Column | str) -> Column:
    """``100 * a / b``, null when ``b`` is 0 or null."""
    a, b = as_double(a), as_double(b)
    return F.when(b != 0, F.lit(100.0) * a / b)


def round1(c: Column | str) -> Column:
    """Round to one decimal, ties to even: ``rint(10 * x) / 10``."""
    return F.rint(as_double(c) * 10) / 10


def pct_round1(a: Column | str, b: Column | str) -> Column:
    """``100 * a / b`` rounded to one decimal, ties to even; 0 unless ``b`` is above 0.

    For integer counts the value is ``rint(1000 * a / b) / 10`` with one
    correctly rounded division, so an exact tie such as 6.25 always gives 6.2.
    """
    a, b = as_double(a), as_double(b)
    return F.when(b > 0, F.rint(F.lit(1000.0) * a / b) / 10).otherwise(F.lit(0.0))


def mean_minutes_round1(minutes: Column | str) -> Column:
    """Mean of whole-second durations given in minutes, to one decimal, ties to even.

    Each value is turned back into its whole seconds and summed exactly, so
    the mean's tenths come from one correctly rounded division
    ``rint(seconds / (6 * n)) / 10`` and do not depend on summation order.
    Null when there are no values.
    """
    seconds = F.rint(col_or(minutes) * 60).cast("long")
    n = F.count(seconds)
    return F.when(n > 0, F.rint(F.sum(seconds).cast("double") / (n * 6)) / 10)


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (null counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def month_label(year: Column | str, month: Column | str) -> Column:
    """Three-letter English month, a space and the year, such as ``Mar 2025``."""
    return F.date_format(F.make_date(col_or(year), col_or(month), F.lit(1)), "MMM yyyy")
