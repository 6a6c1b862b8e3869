"""Typed columns from named fields of JSON object text.

The text is parsed once per row into a ``VARIANT`` (Spark's semi-structured
type) and fields are read by exact, case-sensitive path. A field gives NULL
when the text is NULL or not an object, when the field is absent or JSON
null, or when its JSON value is not a number that fits the requested type.
JSON strings are never read as numbers.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
_INTEGRAL_TYPES = {"tinyint", "smallint", "int", "integer", "bigint", "long"}
_NUMERIC_TYPES = _INTEGRAL_TYPES | {"float", "double"}


def _path(field: str) -> str:
    """JSON path for a dotted field name, each segment matched exactly."""
    return "$" + "".join(f"['{part}']" for part in field.split("."))


def json_field(parsed: Column, field: str, data_type: str) -> Column:
    """Read ``field`` (dotted for nesting) of a parsed variant as ``data_type``."""
    path = _path(field)
    value = F.try_variant_get(parsed, path, "variant")
    dt = data_type.lower()
    if dt in _NUMERIC_TYPES or dt.startswith("decimal"):
        is_number = F.schema_of_variant(value).rlike(_NUMERIC_VARIANT)
        typed = F.try_variant_get(parsed, path, data_type)
        if dt in _INTEGRAL_TYPES:
            as_double = F.try_variant_get(parsed, path, "double")
            is_number = is_number & (as_double == F.floor(as_double))
        return F.when(is_number, typed)
    if dt == "string":
        is_text = F.schema_of_variant(value) == F.lit("STRING")
        return F.when(is_text, F.try_variant_get(parsed, path, "string"))
    return F.try_variant_get(parsed, path, data_type)


def extract_fields(
    df: DataFrame,
    text_col: str,
    spec: Mapping[str, tuple[str, str]],
    keep: list[str] | None = None,
) -> DataFrame:
    """Add one typed column per ``spec`` entry ``name: (field, type)``.

    ``keep`` lists the input columns to carry through (all when omitted).
    """
    parsed = F.try_parse_json(F.col(text_col))
    base = df.select(*(keep if keep is not None else df.columns), parsed.alias("__parsed"))
    out = base.select(
        *(keep if keep is not None else df.columns),
        *(json_field(F.col("__parsed"), field, t).alias(name) for name, (field, t) in spec.items()),
    )
    return out
