"""Sign-ups from the registration log.

A sign-up line has four tab-separated fields: ``uid``, app id, channel and time
(``yyyy-MM-dd HH:mm:ss``). Header lines and other text are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnpulse.functions.text import strict_int
from learnpulse.sources.tables import RECORD_ID, distinct_records

TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def signups(records: DataFrame) -> DataFrame:
    """Each sign-up record once: day as written, channel verbatim, and user."""
    fields = F.split("value", "\t", -1)
    time = F.get(fields, 3)
    valid = time.rlike(TIME) & F.try_to_timestamp(time, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    lines = records.where(F.size(fields) == 4).select(
        *RECORD_ID,
        F.when(valid, F.substring(time, 1, 10).try_cast("date")).alias("day"),
        F.get(fields, 2).alias("channel"),
        strict_int(F.get(fields, 0)).alias("uid"),
    )
    return distinct_records(lines.where("day is not null and uid is not null"))


def daily(records: DataFrame) -> DataFrame:
    """Distinct users per day and channel."""
    return signups(records).groupBy("day", "channel").agg(F.count_distinct("uid").alias("signups"))
