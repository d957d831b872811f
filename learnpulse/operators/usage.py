"""How the platform is used: videos that play at once, and accounts that several people share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnpulse.functions.text import strict_int
from learnpulse.operators import geo, learn, page
from learnpulse.sources.tables import RECORD_ID

HOUR = 3_600_000
#: Hours whose totals are summed together before they are carried on.
BLOCK = 4096


def _floor_div(value: str, by: int) -> Column:
    """Whole quotient rounded down, for any 64-bit integer."""
    return F.expr(f"{value} div {by} - if({value} % {by} < 0, 1, 0)")


def peak_plays(records: DataFrame) -> DataFrame:
    """``hour, starts, peak``: plays that start in each hour since 1970, and the most that run at one moment.

    Starts and ends are counted per millisecond and summed within each hour. How
    many plays run when an hour begins is carried over from the hours before,
    first within blocks of hours and then across them, so no task sorts all plays.
    """
    plays = learn.usable_plays(records, ["ts", "te"])
    marks = plays.select(F.explode(F.array(
        F.struct(F.col("ts").alias("at"), F.lit(1).alias("start"), F.lit(0).alias("end")),
        F.struct(F.col("te").alias("at"), F.lit(0).alias("start"), F.lit(1).alias("end")),
    )).alias("mark")).select("mark.*")
    moments = marks.groupBy("at").agg(F.sum("start").alias("started"), F.sum("end").alias("ended"))
    moments = moments.withColumn("hour", _floor_div("at", HOUR)).withColumn("block", _floor_div("hour", BLOCK))

    def before(*keys: str, order: str):
        return Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    rest = F.sum(F.col("started") - F.col("ended"))
    hours = moments.groupBy("block", "hour").agg(rest.alias("rest"))
    blocks = hours.groupBy("block").agg(F.sum("rest").alias("rest"))
    blocks = blocks.select("block", F.coalesce(F.sum("rest").over(before(order="block")), F.lit(0)).alias("at_block"))
    carried = F.coalesce(F.sum("rest").over(before("block", order="hour")), F.lit(0))
    hours = hours.select("block", "hour", carried.alias("in_block")).join(blocks, "block")
    # A play still runs in the millisecond in which it ends.
    earlier = F.coalesce(F.sum(F.col("started") - F.col("ended")).over(before("hour", order="at")), F.lit(0))
    running = moments.select("hour", "started", (earlier + F.col("started")).alias("running")).where("started > 0")
    peaks = running.groupBy("hour").agg(F.sum("started").alias("starts"), F.max("running").alias("most"))
    return peaks.join(hours, "hour").select(
        "hour", "starts", (F.col("most") + F.col("in_block") + F.col("at_block")).alias("peak")
    )


def shared_accounts(records: DataFrame, ranges: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Learners with page views from different provinces at most ``gap_minutes`` apart, and those views.

    Time is cut into spans as long as the gap. Views of one span are always close
    enough, and of the spans on either side only the latest or earliest view from
    each of two provinces matters. So views meet summaries, never each other, and
    a busy account is spread over its spans.
    """
    gap = gap_minutes * 60_000_000
    user = strict_int("uid")
    views = page.page_events(records, ["uid", "ip"]).select(*RECORD_ID, user.alias("userid"), "ip").where("userid is not null")
    times = records.select(*RECORD_ID, "timestamp").distinct()
    counted = (
        views.join(times, RECORD_ID).groupBy("userid", "ip", "timestamp").agg(F.count(F.lit(1)).alias("views"))
    )
    located = geo.locate(geo.with_ip_number(counted), ranges).where("province is not null and province not in ('', '0')")
    placed = (
        located.groupBy("userid", "province", "timestamp")
        .agg(F.sum("views").alias("views"))
        .withColumn("at", F.unix_micros("timestamp"))
        .withColumn("span", _floor_div("at", gap))
    )
    provinces = placed.groupBy("userid", "span", "province").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    two = lambda at, descending: F.slice(
        F.sort_array(F.collect_list(F.struct(F.col(at).alias("at"), "province")), not descending), 1, 2
    )
    spans = provinces.groupBy("userid", "span").agg(
        F.count(F.lit(1)).alias("provinces"), two("last", True).alias("latest"), two("first", False).alias("earliest")
    )
    own = spans.select("userid", "span", F.col("provinces").alias("here"))
    previous = spans.select("userid", (F.col("span") + 1).alias("span"), "latest")
    following = spans.select("userid", (F.col("span") - 1).alias("span"), "earliest")
    other = lambda near: F.coalesce(
        F.exists(near, lambda v: (v["province"] != F.col("province")) & (F.abs(v["at"] - F.col("at")) <= gap)), F.lit(False)
    )
    keys = ["userid", "span"]
    judged = placed.join(own, keys).join(previous, keys, "left").join(following, keys, "left")
    judged = judged.withColumn("conflict", (F.col("here") > 1) | other("latest") | other("earliest"))
    conflicting = lambda column: F.when(F.col("conflict"), F.col(column))
    return (
        judged.groupBy("userid")
        .agg(
            F.sum("views").alias("views"),
            F.sum(conflicting("views")).alias("conflicting_views"),
            F.count_distinct(conflicting("province")).alias("provinces"),
            F.min(conflicting("timestamp")).alias("first_conflict"),
            F.max(conflicting("timestamp")).alias("last_conflict"),
        )
        .where("conflicting_views > 0")
    )
