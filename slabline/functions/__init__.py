"""Column expressions used by every report. All are native Spark functions,
so they run inside whole-stage code generation with no Python per row."""

from slabline.functions.text import ascii_only, event_day, fold_case, material_key
from slabline.functions.numbers import (
    QUANTITY_PATTERN,
    is_decimal_text,
    whole_quantity,
    quantity_outcome,
    hive_int,
)
from slabline.functions.dates import (
    parse_day,
    parse_iso_day,
    received_day,
    installed_day,
    event_time,
    working_days_before,
    business_lead_time,
    calendar_lead_time,
    epoch_day,
    month_of,
)

__all__ = [
    "ascii_only",
    "event_day",
    "fold_case",
    "material_key",
    "QUANTITY_PATTERN",
    "is_decimal_text",
    "whole_quantity",
    "quantity_outcome",
    "hive_int",
    "parse_day",
    "parse_iso_day",
    "received_day",
    "installed_day",
    "event_time",
    "working_days_before",
    "business_lead_time",
    "calendar_lead_time",
    "epoch_day",
    "month_of",
]
