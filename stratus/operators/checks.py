"""Column checks: not-null and uniqueness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_violations(df: DataFrame, columns: Sequence[str],
                    flag_column: str = "null_columns") -> DataFrame:
    """Rows where any of ``columns`` is NULL, naming those columns in order."""
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    return df.where(any_null).withColumn(flag_column, F.array_compact(names))


def duplicate_keys(df: DataFrame, columns: Sequence[str], count_name: str = "n") -> DataFrame:
    """Non-NULL values of ``columns`` occurring more than once, with counts.

    The count is a partial (map-side) aggregate, so a hot value is counted
    per partition before the shuffle.
    """
    return (df.select(*columns).dropna(subset=list(columns))
            .groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))
