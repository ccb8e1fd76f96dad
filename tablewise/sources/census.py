"""Census income lines: parse, clean and validate.

The census files are headerless CSV text with 15 positional fields and no
quoting. They arrive as a table ``(line_id, file, line)``; ``file`` is
``census.data`` (training) or ``census.test``. Everything here is a single
narrow projection or filter, so it pipelines into whatever reads it and the
Parquet scan only reads the three columns.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.functions.text import (
    has_text,
    is_number,
    read_number,
    strip_leading_ws,
    strip_ws,
)

TRAIN_FILE = "census.data"
TEST_FILE = "census.test"

# The 15 census fields in file order; the last one is the income label.
CENSUS_COLUMNS = [
    "age",
    "workclass",
    "fnlwgt",
    "education",
    "education-num",
    "marital-status",
    "occupation",
    "relationship",
    "race",
    "sex",
    "capital-gain",
    "capital-loss",
    "hours-per-week",
    "native-country",
    "label",
]
# The six numeric fields; the other eight non-label fields are text.
NUMERIC_COLUMNS = [
    "age",
    "fnlwgt",
    "education-num",
    "capital-gain",
    "capital-loss",
    "hours-per-week",
]
TEXT_COLUMNS = [c for c in CENSUS_COLUMNS[:-1] if c not in NUMERIC_COLUMNS]
LABEL = "label"
# The two income classes; test labels carry a trailing dot before cleaning.
LABEL_LOW = "<=50K"
LABEL_HIGH = ">50K"
KNOWN_LABELS = [LABEL_LOW, LABEL_HIGH]

N_FIELDS = len(CENSUS_COLUMNS)
RAW_COLUMNS = [f"_c{i}" for i in range(N_FIELDS)]


def _pieces(line: Column) -> Column:
    return F.split(line, ",", -1)


def parse_lines(lines: DataFrame, keep_blank: bool = False) -> DataFrame:
    """Positional text columns ``_c0`` .. ``_c14`` for every non-blank line.

    Pieces are kept exactly as written (leading blanks, label dots); missing
    and empty pieces are NULL; pieces after the 15th are ignored. With
    ``keep_blank`` blank lines stay too, flagged by ``is_blank``, so one scan
    can count lines and clean rows together.
    """
    pieces = _pieces(F.col("line"))
    fields = [F.nullif(F.get(pieces, i), F.lit("")).alias(f"_c{i}") for i in range(N_FIELDS)]
    if keep_blank:
        return lines.select("line_id", "file", (~has_text("line")).alias("is_blank"), *fields)
    return lines.where(has_text("line")).select("line_id", "file", *fields)


def _clean_field(name: str, raw: Column) -> Column:
    if name in NUMERIC_COLUMNS:
        return read_number(raw).alias(name)
    if name == LABEL:
        return F.replace(strip_leading_ws(raw), F.lit("."), F.lit("")).alias(name)
    return strip_leading_ws(raw).alias(name)


def clean_parsed(parsed: DataFrame) -> DataFrame:
    """Typed census rows from parsed lines: leading white space stripped,
    columns named, numbers read as doubles (NULL when unreadable), every dot
    removed from the label. '?' stays a category of its own."""
    extra = [c for c in parsed.columns if c not in ("line_id", "file", *RAW_COLUMNS)]
    return parsed.select(
        "line_id",
        "file",
        *extra,
        *[_clean_field(name, F.col(raw)) for name, raw in zip(CENSUS_COLUMNS, RAW_COLUMNS)],
    )


def clean_lines(lines: DataFrame) -> DataFrame:
    """``census_clean``: one typed row per non-blank census line."""
    return clean_parsed(parse_lines(lines))


def bad_line_reason(line: Column) -> Column:
    """First failing validation of a raw line, or NULL for a good line.

    'empty' (no visible character), 'field_count' (not exactly 15 pieces),
    'bad_number' (a numeric piece that is not a decimal number) or 'bad_label'
    (the label, stripped of white space and dots, is not a known class).
    """
    checks = line_checks(line)
    return (
        F.when(checks["empty"], "empty")
        .when(checks["field_count"], "field_count")
        .when(checks["bad_number"], "bad_number")
        .when(checks["bad_label"], "bad_label")
    )


def line_checks(line: Column) -> dict[str, Column]:
    """Each validation of a raw line on its own, as boolean columns."""
    pieces = _pieces(line)
    numeric_ok = [is_number(F.get(pieces, CENSUS_COLUMNS.index(c))) for c in NUMERIC_COLUMNS]
    label_text = F.replace(strip_ws(F.get(pieces, N_FIELDS - 1)), F.lit("."), F.lit(""))
    return {
        "empty": ~has_text(line),
        "field_count": F.size(pieces) != N_FIELDS,
        "bad_number": ~functools.reduce(lambda a, b: a & b, numeric_ok),
        "bad_label": ~F.coalesce(label_text.isin(*KNOWN_LABELS), F.lit(False)),
    }


def bad_lines(lines: DataFrame) -> DataFrame:
    """``census_bad_lines``: every failing line with the first reason that applies."""
    return (
        lines.select("line_id", "file", bad_line_reason(F.col("line")).alias("reason"))
        .where(F.col("reason").isNotNull())
    )
