"""Deterministic hashed keys.

A key is the lower-case hex MD5 of the listed values as text, joined by
``-``, with NULL written as ``__null__``.  Order matters, so ``(a, NULL)``
and ``(NULL, a)`` give different keys.  Text forms:

* dates ``yyyy-MM-dd`` and timestamps ``yyyy-MM-dd HH:mm:ss``;
* doubles as the shortest exact decimal, ``.0`` for whole numbers and
  exponent form (``1.0E-4``) below 0.001 - Spark's own double-to-string;
* integers in plain decimal; strings as stored (UTF-8 bytes).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType, DateType, DoubleType, FloatType, TimestampNTZType, TimestampType,
)

NULL_SENTINEL = "__null__"


def key_text(c: Column, dtype: DataType) -> Column:
    """Text form of one key part, NULL stays NULL."""
    if isinstance(dtype, (DoubleType, FloatType)):
        # Adding 0.0 turns -0.0 into 0.0, so equal values hash equally.
        return (c.cast("double") + F.lit(0.0)).cast("string")
    if isinstance(dtype, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def hash_key(parts: Sequence[tuple[Column, DataType]]) -> Column:
    """MD5 key of ``(column, type)`` parts in order."""
    texts = [F.coalesce(key_text(c, t), F.lit(NULL_SENTINEL)) for c, t in parts]
    return F.md5(F.concat_ws("-", *texts))


def surrogate_key(df: DataFrame, columns: Sequence[str]) -> Column:
    """MD5 key over named columns of ``df``, types taken from its schema."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return hash_key([(F.col(name), types[name]) for name in columns])


def guarded_key(df: DataFrame, columns: Sequence[str]) -> Column:
    """Key of ``columns``, or NULL when any of them is NULL.

    This is what a plain equality lookup against a dimension keyed by the
    same columns returns: NULL never equals anything, so such rows find no
    member.
    """
    any_null = F.lit(False)
    for name in columns:
        any_null = any_null | F.col(name).isNull()
    return F.when(~any_null, surrogate_key(df, columns))
