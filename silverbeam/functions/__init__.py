"""Column expressions used by the reports. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from silverbeam.functions.calendar import as_timestamp, with_calendar
from silverbeam.functions.fields import extract_fields, json_field
from silverbeam.functions.filters import exclude_values
from silverbeam.functions.geo import haversine_km, unit_vector_km
from silverbeam.functions.text import clean_place
from silverbeam.functions.timefmt import format_local_time, utc_to_zone

__all__ = [
    "as_timestamp",
    "with_calendar",
    "extract_fields",
    "json_field",
    "exclude_values",
    "haversine_km",
    "unit_vector_km",
    "clean_place",
    "format_local_time",
    "utc_to_zone",
]
