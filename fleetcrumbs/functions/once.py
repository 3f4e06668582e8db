"""Columns that are computed once, however many filters and later columns use them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add costly ``columns`` as a generated row.

    A filter on a plain column is moved below it and computes it again, for each time that it is named.  Filters
    stay above a generated row.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))
