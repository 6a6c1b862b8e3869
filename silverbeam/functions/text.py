"""Normalising free-text place names so that spellings compare equal."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form (Spark has no built-in normaliser); NULL stays NULL."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def clean_place(c: Column | str) -> Column:
    """Unicode NFC, trimmed, inner white space collapsed, lower case; '' is NULL.

    Makes ``' Chicago '``, ``'CHICAGO'`` and a decomposed-accent spelling of a
    name the same value. The normaliser runs in Python for every row, so
    clean distinct values and join them back where a table is large.
    """
    col = F.col(c) if isinstance(c, str) else c
    composed = F.when(col.rlike(r"^[\x00-\x7F]*$"), col).otherwise(nfc(col))
    cleaned = F.lower(F.trim(F.regexp_replace(composed, r"(?U)\s+", " ")))
    return F.when(cleaned == "", F.lit(None).cast("string")).otherwise(cleaned)
