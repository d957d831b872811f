"""JSON column expressions for the page-view and course-learning logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def object_keys(value: Column | str) -> Column:
    """Top-level keys of a JSON object; NULL when the text is not one.

    NULL, empty text, cut-off JSON, arrays, scalars and an object with anything
    after it all give NULL. Strings may be single- or double-quoted; keys must be
    quoted.
    """
    text = _c(value)
    # The parser stops at the object's end; as the only element of an array, it must be all there is.
    alone = text.rlike(r"\}\s*\z") & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
    return F.when(alone, F.json_object_keys(text))


def is_json_object(value: Column | str) -> Column:
    return F.coalesce(object_keys(value).isNotNull(), F.lit(False))


#: Whatever comes before the next number, strings as a whole, and the number.
_NUMBER = r"""\G((?:[^"'0-9\-]++|"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')*+)(-?[0-9][0-9.eE+\-]*+)"""


def numbers_as_text(value: Column | str) -> Column:
    """The JSON with fractions and powers in quotes, as a parser would respell them (``1.50`` as ``1.5``)."""
    text = _c(value)
    return F.when(text.rlike(r":\s*-?[0-9]+[.eE]"), F.regexp_replace(text, _NUMBER, r'$1"$2"')).otherwise(text)


def text_fields_schema(names: list[str]) -> StructType:
    return StructType([StructField(n, StringType()) for n in names])
