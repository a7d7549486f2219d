"""Safe arithmetic expressions for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two count columns, returning 0.0 if the denominator is zero or null."""
    return when(col(denominator) > 0, col(numerator) / col(denominator)).otherwise(0.0)


def sum_if(condition: Column, column: str) -> Column:
    """Sum ``column`` over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(when(condition, col(column)).otherwise(0))
