"""Column expressions: each takes and returns a Spark ``Column`` and runs inside generated code."""

from crashlake.functions.encode import (
    argmax,
    flag_to_int,
    id_number_divisible,
    one_hot_label,
    shift_label,
    text_flag,
    to_int,
)
from crashlake.functions.text import contains_any, coordinate_key, decimal_text, strip_zip_suffix
from crashlake.functions.time import (
    clock_text,
    date_of,
    date_to_timestamp,
    day_of_week,
    duration_seconds,
    is_datetime_text,
    parse_timestamp,
    second_of_day,
)

__all__ = [
    "argmax", "clock_text", "contains_any", "coordinate_key", "date_of", "date_to_timestamp",
    "day_of_week", "decimal_text", "one_hot_label", "shift_label",
    "duration_seconds", "flag_to_int", "id_number_divisible", "is_datetime_text", "parse_timestamp", "second_of_day",
    "strip_zip_suffix", "text_flag", "to_int",
]
