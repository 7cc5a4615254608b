"""Integer arithmetic that stays exact beyond the 53-bit precision of a double."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quotient(dividend: Column, divisor: int) -> Column:
    """Divide ``dividend`` by ``divisor`` using integer division, truncating towards zero."""
    return F.call_function(
        "div", dividend.cast("bigint"), F.lit(divisor).cast("bigint")
    )
