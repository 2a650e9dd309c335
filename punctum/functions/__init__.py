"""Column helpers: pure Spark SQL expressions, evaluated inside whole-stage codegen."""

from punctum.functions.columns import (
    bin_index, bin_label, bin_labels, count_non_null, decode_flags, department_of,
    first_segment, haversine_km, minutes_between, null_sentinels, period_label, route_label,
    short_code, split_coordinates,
)

__all__ = [
    "bin_index", "bin_label", "bin_labels", "count_non_null", "decode_flags", "department_of",
    "first_segment", "haversine_km", "minutes_between", "null_sentinels", "period_label",
    "route_label", "short_code", "split_coordinates",
]
