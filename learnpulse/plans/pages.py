"""Page-view jobs over the landed page topic (``page_records``) and address ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnpulse.functions.text import region_field as field
from learnpulse.operators import geo, page
from learnpulse.session import run_folder
from learnpulse.sinks.tables import written
from learnpulse.sources.tables import read_records, read_table

PAGE_RECORDS = "page_records"
IP_RANGES = "ip_ranges"


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, data_dir, PAGE_RECORDS)


def malformed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page record with ``valid``: whether its value is one JSON object."""
    return page.json_validity(_records(spark, data_dir))


def parse_page_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven page-view fields as text, absent keys empty and JSON null kept."""
    events = page.page_events(_records(spark, data_dir))
    return events.select("partition", "offset", *page.PAGE_FIELDS)


def page_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page records unusable for the funnel, with their first failing reason, as written to a quarantine table."""
    rejects = page.page_rejects(_records(spark, data_dir)).select("partition", "offset", "value", "reason")
    return written(spark, rejects, run_folder(spark, "page_log_quarantine"), "page_quarantine")


def page_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    funnel = page.funnel_rows(_records(spark, data_dir))
    return page.path_counts(funnel).select(*page.PAGE_IDS, "num")


def page_exit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of views per page that end a session."""
    return page.exit_rates(page.funnel_rows(_records(spark, data_dir)))


def page_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return page.view_counts(page.funnel_rows(_records(spark, data_dir)))


def page_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per page with conversion rates 1 -> 2 -> 3 as whole percent text."""
    return page.page_funnel(page.funnel_rows(_records(spark, data_dir)))


def _located_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return page.page_events(_records(spark, data_dir), ["ip"])


def ip_to_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page view with its address as a number and the province holding it."""
    events = geo.with_ip_number(_located_events(spark, data_dir))
    ranges = read_table(spark, data_dir, IP_RANGES)
    return geo.locate(events, ranges).select("partition", "offset", "ip", "ip_num", "province")


def province_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    ranges = read_table(spark, data_dir, IP_RANGES)
    return geo.province_clicks(_located_events(spark, data_dir), ranges)


def top_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.top_provinces(province_clicks(spark, data_dir), 3)


def unresolved_ip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    ranges = read_table(spark, data_dir, IP_RANGES)
    return geo.unresolved_report(_located_events(spark, data_dir), ranges)


def ip_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.range_problems(read_table(spark, data_dir, IP_RANGES))


def region_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """The province (third '|'-separated field) of each range's region text."""
    ranges = read_table(spark, data_dir, IP_RANGES)
    return ranges.select("start_ip", field("region").alias("province"))


IP_RANGE_CHECK_SQL = r"""
WITH r AS (SELECT start_ip, end_ip, region FROM ip_ranges),
good AS (SELECT * FROM r WHERE start_ip >= 0 AND end_ip <= 4294967295 AND start_ip <= end_ip),
ov AS (
  SELECT DISTINCT a.start_ip, a.end_ip FROM good a JOIN good b
    ON a.start_ip <= b.end_ip AND b.start_ip <= a.end_ip
   AND NOT (a.start_ip = b.start_ip AND a.end_ip = b.end_ip AND a.region IS NOT DISTINCT FROM b.region)
)
SELECT r.start_ip, r.end_ip,
  CASE
    WHEN NOT (r.start_ip >= 0 AND r.end_ip <= 4294967295 AND r.start_ip <= r.end_ip) THEN 'bad_bounds'
    WHEN ov.start_ip IS NOT NULL THEN 'overlap'
    WHEN len(string_split(r.region, '|')) < 5 THEN 'short_region'
  END AS problem
FROM r LEFT JOIN ov ON r.start_ip = ov.start_ip AND r.end_ip = ov.end_ip
WHERE problem IS NOT NULL
"""

REGION_FIELD_SQL = r"""
SELECT start_ip, coalesce(string_split(region, '|')[3], '') AS province FROM ip_ranges
"""
