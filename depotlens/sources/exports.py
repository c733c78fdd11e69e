"""Parse whole-sheet CSV exports held as text, one export file per row.

Each export file is one row (``export_id``, ``exported_at``, ``file_name``,
``body``).  The body is split into records and fields with Spark's regular
expression functions, so parsing runs in the JVM, one task per group of
files, and no file passes through the driver or a Python worker.

CSV rules: fields are comma-separated; a field in double quotes may hold
commas, line breaks and doubled quotes; records end with LF, CRLF or CR;
wholly empty lines are skipped, while a line of bare commas is a record of
empty fields.  The first record is the header; fields bind to columns by
their trimmed header names, in any order, and blank headers are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.functions.expressions import null_token, strip_space
from depotlens.sources.schemas import TARGET_HEADERS

# A field: a quoted text and what may follow it up to the comma, or plain text.
# A quote opens a text only at the start of a field.  Possessive quantifiers
# keep the match linear even for very long fields.
_CELL = r'(?:"(?:[^"]++|"")*+"?[^,\n]*+|[^,\n]*+)'
_RECORD = rf"{_CELL}(?:,{_CELL})*+(?:\n|\z)"
# Records get a leading comma, so that every match is non-empty and no field is skipped.
_FIELD = rf",({_CELL})"


def _unquote(field):
    quoted = F.startswith(field, F.lit('"'))
    inner = F.regexp_replace(F.regexp_replace(field, r'^"|"\z', ""), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def _fields(record):
    prefixed = F.concat(F.lit(","), record)
    return F.transform(F.regexp_extract_all(prefixed, F.lit(_FIELD), 1), _unquote)


def parse_csv_records(files: DataFrame, key: str = "export_id", body: str = "body") -> DataFrame:
    """One row per data record: ``key``, ``record`` (1-based), ``header`` and ``fields``.

    ``header`` holds the trimmed header names of the record's file, so that
    fields can be bound by name.
    """
    lines = F.transform(
        F.regexp_extract_all(F.col(body), F.lit(_RECORD), 0),
        lambda r: F.regexp_replace(r, r"\r?\n\z", ""),
    )
    non_empty = F.filter(lines, lambda r: r != "")
    staged = files.select(F.col(key), non_empty.alias("records"))
    header = F.transform(_fields(F.try_element_at("records", F.lit(1))), strip_space)
    exploded = staged.select(
        key,
        header.alias("header"),
        F.posexplode(F.slice("records", 2, F.greatest(F.size("records") - 1, F.lit(0)))).alias(
            "pos", "line"
        ),
    )
    return exploded.select(
        key,
        (F.col("pos") + 1).cast("int").alias("record"),
        "header",
        _fields(F.col("line")).alias("fields"),
    )


def bind_by_header(records: DataFrame, names: dict[str, str], key: str = "export_id") -> DataFrame:
    """Bind each record's fields to columns by header name; null tokens become null.

    A name missing from the header, or a record shorter than its header,
    gives null.  Blank header names are never looked up, so blank columns
    are dropped even when they hold data.
    """
    cols = []
    for header_name, column in names.items():
        pos = F.array_position("header", F.lit(header_name))
        value = F.when(pos > 0, F.try_element_at("fields", pos.cast("int")))
        cols.append(null_token(value).alias(column))
    return records.select(key, "record", *cols)


def read_target_exports(exports: DataFrame) -> DataFrame:
    """Every targets export parsed into text records bound by trimmed header names."""
    records = parse_csv_records(exports.select("export_id", "body"))
    return bind_by_header(records, TARGET_HEADERS)
