"""Paired unnesting of parallel arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unnest_paired(df: DataFrame, arrays: Sequence[tuple[str, str, str]],
                  keep: Sequence[str], length: int = 24, shift: int = 24,
                  index_name: str = "idx") -> DataFrame:
    """Emit ``length`` rows per input row, pairing element i with i+shift.

    ``arrays`` lists ``(array_column, first_name, second_name)``; row ``i``
    (0-based) gets element ``i`` of each array as ``first_name`` and element
    ``i + shift`` as ``second_name``.  A missing element or a NULL array
    gives NULL, so every input row yields exactly ``length`` rows; elements
    at or past ``length + shift`` are never read.

    The pairs are built per input row with ``transform`` and expanded with
    ``inline``, so the arrays themselves are not copied into the output
    rows: only the scalar ``keep`` columns travel with each generated row.
    """
    def element_pair(i):
        fields = [i.alias(index_name)]
        for array_col, first, second in arrays:
            arr = F.col(array_col)
            fields.append(F.get(arr, i).alias(first))
            fields.append(F.get(arr, i + F.lit(shift)).alias(second))
        return F.struct(*fields)

    pairs = F.transform(F.sequence(F.lit(0), F.lit(length - 1)), element_pair)
    return df.select(*[F.col(c) for c in keep], F.inline(pairs))
