"""Temperature units.

The service labels temperatures with a unit string; analyses across sites
convert everything to degrees Fahrenheit.  Any label other than the two
below gives NULL, never a guess.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit labels as the forecast service writes them.
FAHRENHEIT_LABEL = "°F"
CELSIUS_LABEL = "°C"


def to_fahrenheit(value: Column, unit_label: Column) -> Column:
    """Temperature in degrees F from a value and its unit label."""
    return (
        F.when(unit_label == F.lit(FAHRENHEIT_LABEL), value)
        .when(unit_label == F.lit(CELSIUS_LABEL), value * F.lit(9.0) / F.lit(5.0) + F.lit(32.0))
    )
