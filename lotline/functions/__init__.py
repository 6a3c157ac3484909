"""Scalar Column expressions: text cleaning, time parsing and identifiers."""

from lotline.functions.ids import (
    PART_CODE,
    document_name,
    extract_part,
    prefix_part,
    probe_label,
    short_serial,
    site_serial,
    tool_from_name,
    verdict,
)
from lotline.functions.text import (
    WS,
    blank_to_null,
    csv_line,
    cut_at,
    first_token,
    float_number,
    is_blank,
    keep_alnum,
    keep_letters,
    label_number,
    number_failed,
    plain_decimal_text,
    plain_number,
    safe_name,
    strip_line_breaks,
    to_half_width,
    trim_ws,
)
from lotline.functions.times import (
    ISO_SECONDS,
    MIXED_TIME_FORMATS,
    SHEET_TIME_FORMATS,
    SLASH_MARK_FORMATS,
    age_days,
    bucket_start,
    date_serial,
    excel_day,
    format_time,
    parse_time,
    sort_key,
    to_datetime,
    ts_lit,
    with_time,
)

__all__ = [
    "PART_CODE", "WS", "ISO_SECONDS", "MIXED_TIME_FORMATS", "SHEET_TIME_FORMATS",
    "SLASH_MARK_FORMATS", "age_days", "blank_to_null", "bucket_start", "csv_line",
    "cut_at", "date_serial", "document_name", "excel_day", "extract_part", "first_token",
    "float_number", "format_time", "is_blank", "keep_alnum", "keep_letters",
    "label_number", "number_failed", "parse_time", "plain_decimal_text", "plain_number",
    "prefix_part", "probe_label", "safe_name", "short_serial", "site_serial", "sort_key",
    "strip_line_breaks", "to_datetime", "to_half_width", "tool_from_name", "trim_ws",
    "ts_lit", "verdict", "with_time",
]
