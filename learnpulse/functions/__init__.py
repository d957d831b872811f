"""Column expressions shared by the batch and streaming jobs."""

from learnpulse.functions.ip import ip_bucket, ip_to_long
from learnpulse.functions.json import is_json_object, object_keys
from learnpulse.functions.numbers import percent_text, safe_ratio
from learnpulse.functions.text import (
    composite_key,
    decode_id_list,
    encode_id_list,
    field_count,
    is_strict_int,
    region_field,
    split_composite_key,
    strict_int,
    strip_numbering,
    strip_trailing_tabs,
    tab_fields,
)
from learnpulse.functions.times import day_bucket, epoch_millis, format_day, format_stamp, update_stamp

__all__ = [
    "composite_key",
    "day_bucket",
    "decode_id_list",
    "encode_id_list",
    "epoch_millis",
    "field_count",
    "format_day",
    "format_stamp",
    "ip_bucket",
    "ip_to_long",
    "is_json_object",
    "is_strict_int",
    "object_keys",
    "percent_text",
    "region_field",
    "safe_ratio",
    "split_composite_key",
    "strict_int",
    "strip_numbering",
    "strip_trailing_tabs",
    "tab_fields",
    "update_stamp",
]
