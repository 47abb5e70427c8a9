"""Column expressions used across the jobs (all JVM-side built-ins)."""

from meterflow.functions.numeric import (
    exact_decimal,
    nan_to_null,
    round_half_even,
    round_half_up,
    safe_ratio,
)
from meterflow.functions.ordering import position_in_list
from meterflow.functions.time import (
    day_name,
    hour_of_day,
    parse_timestamp,
    seconds_since_midnight,
    week_status,
    work_shift,
)

__all__ = [
    "day_name",
    "exact_decimal",
    "hour_of_day",
    "nan_to_null",
    "parse_timestamp",
    "position_in_list",
    "round_half_even",
    "round_half_up",
    "safe_ratio",
    "seconds_since_midnight",
    "week_status",
    "work_shift",
]
