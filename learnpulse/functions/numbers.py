"""Numeric column expressions: safe ratios and percent text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double; 0.0 for a missing count or a zero denominator.

    ``try_divide`` keeps ANSI mode from raising on a zero denominator.
    """
    ratio = F.try_divide(_c(num).cast("double"), _c(den).cast("double"))
    return F.coalesce(ratio, F.lit(0.0))


def percent_text(ratio: Column | str) -> Column:
    """Whole-percent text in the US style: ``0.125 -> '12%'``, ``12.5 -> '1,250%'``.

    The ratio is multiplied by 100 in double precision, rounded half to even,
    grouped by thousands with commas and followed by '%'.
    """
    whole = F.bround(_c(ratio).cast("double") * F.lit(100.0), 0)
    return F.concat(F.format_number(whole, 0), F.lit("%"))
