"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from skyfold.functions.numeric import mean_half_even, nan_to_null, round_half_even, to_number
from skyfold.functions.clock import (
    epoch_seconds_to_timestamp, parse_timestamp, shift_to_local, stamp_time, utc_date, utc_hour,
    weekday_name, wall_clock_hour,
)
from skyfold.functions.json import json_path_present, json_path_text
from skyfold.functions.labels import (temperature_band, unit_symbol, value_label, TEMP_BAND_EDGES,
                                      TEMP_BAND_LABELS)
from skyfold.functions.export import rows_to_json

__all__ = [
    "mean_half_even", "nan_to_null", "round_half_even", "to_number", "epoch_seconds_to_timestamp",
    "shift_to_local", "utc_date", "utc_hour", "weekday_name", "wall_clock_hour",
    "parse_timestamp", "stamp_time", "json_path_present", "json_path_text", "unit_symbol",
    "temperature_band", "value_label", "TEMP_BAND_EDGES", "TEMP_BAND_LABELS",
    "rows_to_json",
]
