"""Temperature thresholds and predicates, in degrees Celsius."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions import ColumnOrName, as_column

# The report includes days above freezing; cold drinks are promoted on days above 25 degrees.
FREEZING_C = 0.0
PROMO_THRESHOLD_C = 25.0

# Daily means outside this range are sentinel values or in a different unit.
PLAUSIBLE_RANGE_C = (-90.0, 60.0)


def is_above_threshold(
    threshold_c: float, temperature: ColumnOrName = "avg_tmpr_c"
) -> Column:
    """Check that the temperature exceeds the threshold. As in Spark, NaN exceeds every number.

    NaN is checked explicitly because Parquet statistics exclude it: a plain comparison would be
    pushed down to the scan, which could then skip a row group of cold readings containing a NaN.
    """
    temperature = as_column(temperature)
    return (temperature > threshold_c) | F.isnan(temperature)


def promo_cold_drinks(
    temperature: ColumnOrName = "avg_tmpr_c", threshold_c: float = PROMO_THRESHOLD_C
) -> Column:
    """Flag days above the promotion threshold; false if the temperature is null."""
    return F.coalesce(is_above_threshold(threshold_c, temperature), F.lit(False))


def is_plausible_temperature(temperature: ColumnOrName = "avg_tmpr_c") -> Column:
    """Check that a daily mean temperature is in the plausible range; null for null input."""
    return as_column(temperature).between(*PLAUSIBLE_RANGE_C)
