"""IPv4 text to number, and the /16 bucket used to join addresses to ranges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four dot-separated runs of ASCII digits and nothing else.
DOTTED_QUAD = r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+\z"
BUCKET_BITS = 16


def ip_to_long(ip: Column | str) -> Column:
    """``a*2^24 + b*2^16 + c*2^8 + d`` for a strict dotted quad, else NULL.

    The text is split once and folded octet by octet; an octet outside 0 to
    255 (leading zeros allowed) makes the fold, and so the result, NULL.
    """
    c = F.col(ip) if isinstance(ip, str) else ip

    def step(acc: Column, part: Column) -> Column:
        octet = part.try_cast("int")
        return F.when((octet >= 0) & (octet <= 255), acc * F.lit(256) + octet)

    number = F.aggregate(F.split(c, r"\.", -1), F.lit(0).cast("long"), step)
    return F.when(c.rlike(DOTTED_QUAD), number)


def ip_bucket(ip_num: Column | str) -> Column:
    c = F.col(ip_num) if isinstance(ip_num, str) else ip_num
    return F.shiftright(c, BUCKET_BITS)
