"""Text column expressions: tab-separated log lines, id lists, labels and cleaning.

Every function returns a ``Column`` built from Spark's own expressions, so it
stays inside whole-stage code generation and can be used on batch and
streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions evaluated by Spark. ``\z`` is the very end of the
# text; ``$`` would also match before a final line break.
TRAILING_TABS = r"\t+\z"
STRICT_INT = r"^[+-]?[0-9]+\z"
# The digits a text starts with, and every dot that is not its first character.
NUMBERING = r"^[0-9]+|(?!^)[.]"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_trailing_tabs(col: Column | str) -> Column:
    """Remove every tab at the end of the text, nothing else."""
    return F.regexp_replace(_c(col), TRAILING_TABS, "")


def tab_fields(col: Column | str) -> Column:
    """Split a log line on tabs, ignoring trailing empty fields.

    Interior empty fields are kept as empty text; an empty line has one field.
    """
    return F.split(strip_trailing_tabs(col), "\t", -1)


def field_count(col: Column | str) -> Column:
    """Number of tab-separated fields of a line, ignoring trailing tabs."""
    return F.size(tab_fields(col))


def strict_int(col: Column | str, type_name: str = "int") -> Column:
    """Parse an optional sign and ASCII digits into an integer type.

    Anything else (spaces, other characters, empty text, out of range) is NULL,
    so a bad id never raises under ANSI mode.
    """
    c = _c(col)
    return F.when(c.rlike(STRICT_INT), c.try_cast(type_name))


def is_strict_int(col: Column | str, type_name: str = "int") -> Column:
    """True when ``strict_int`` gives a value; false (never NULL) otherwise."""
    return F.coalesce(strict_int(col, type_name).isNotNull(), F.lit(False))


def composite_key(*cols: Column | str, sep: str = "_") -> Column:
    """Readable label from integer ids, e.g. ``-5_12_1207``."""
    return F.concat_ws(sep, *[_c(c).cast("string") for c in cols])


def split_composite_key(label: Column | str, n: int, sep: str = "_") -> list[Column]:
    """Integer ids back from a ``composite_key`` label."""
    parts = F.split(_c(label), sep, -1)
    return [F.get(parts, i).try_cast("int") for i in range(n)]


def decode_id_list(col: Column | str) -> Column:
    """Comma-joined ids to an array, in stored order, empty elements kept."""
    return F.split(_c(col), ",", -1)


def encode_id_list(col: Column | str) -> Column:
    """Array of ids to comma-joined text."""
    return F.array_join(_c(col), ",")


def region_field(region: Column | str, index: int = 3) -> Column:
    """The ``index``-th '|'-separated field of a region; empty text when absent."""
    return F.split_part(_c(region), F.lit("|"), F.lit(index))


def pipe_field_count(region: Column | str) -> Column:
    return F.size(F.split(_c(region), r"\|", -1))


def strip_numbering(col: Column | str) -> Column:
    """Drop a leading run of ASCII digits and every dot except a leading one.

    ``'1234aaa.qweqweqwe.'`` gives ``'aaaqweqweqwe'`` and ``'.a.1'`` gives ``'.a1'``.
    """
    return F.regexp_replace(_c(col), NUMBERING, "")
