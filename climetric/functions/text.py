"""Text expressions: CSV field splitting, measure parsing and name keys."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climetric.schema import MISSING_TOKENS

# A field and the comma behind it, read from the left: plain text and closed quoted parts. A
# quote that nothing closes is text like any other, so it spoils no field but its own.
_FIELD = r'([^",]*+(?:(?:"[^"]*+"|"(?![^"]*"))[^",]*+)*+),'
_QUOTED = r'(?s)^".*"\z'
# A plain decimal number: optional sign, digits with an optional fraction.
_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"


def strip_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"),
                  F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def _unquote(field: Column) -> Column:
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(field.rlike(_QUOTED) & (F.length(field) >= 2),
                  F.regexp_replace(inner, '""', '"')).otherwise(field)


def csv_fields(line: Column) -> Column:
    """Split a CSV line on commas, honouring double quotes.

    Quoted fields lose their surrounding quotes and keep the commas inside;
    a doubled quote inside a quoted field stands for one quote. Lines without
    any quote take a plain split.
    """
    quoted = F.transform(F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD), F.lit(1)), _unquote)
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(quoted)


def field_at(fields: Column, position: int | Column) -> Column:
    """The field at a 1-based position, or null when the row is shorter."""
    pos = position if isinstance(position, Column) else F.lit(position)
    return F.when((pos >= 1) & (F.size(fields) >= pos), F.element_at(fields, pos))


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def parse_measure(text: Column) -> Column:
    """A measure as written: a decimal number, NaN for exactly 'NaN', else null."""
    return (
        F.when(text == "NaN", F.lit(float("nan")))
        .when(text.rlike(_DECIMAL), text.try_cast("double"))
    )


def missing_to_null(text: Column) -> Column:
    """A header-bound field, null when empty or one of the missing-value tokens."""
    return F.when((text != "") & ~text.isin(*MISSING_TOKENS), text)


def file_name(path: Column) -> Column:
    """The text after the last '/' of a path."""
    return F.substring_index(path, "/", -1)


def unescaped_path(path: Column) -> Column:
    """A file's path as a listing shows it, from the escaped form that scans give."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _name_key(name: str | None) -> str | None:
    if name is None:
        return None
    composed = unicodedata.normalize("NFC", name)
    return " ".join(composed.split()).casefold()


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Canonical key of a name: composed Unicode, trimmed, single spaces, case-folded.

    Meant for distinct names (after an aggregate), not for every row.
    """
    return names.map(_name_key)
