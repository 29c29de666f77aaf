"""Feature transformations shared across models."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_count(count: Column | str) -> Column:
    """Return ``ln(1 + count)`` to compress long-tailed counts. Null and negative counts map to 0."""
    return F.log1p(F.greatest(count, F.lit(0)))
