"""Declarative data quality checks for any table: row-level rules and key uniqueness.

A rule is a boolean column that is true for rows that violate it. The counting functions all return
``check_name`` and ``violations``, and ``report`` unions their results.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, greatest, lit


def is_any_null(*columns: str) -> Column:
    """Return whether any of the columns is null."""
    return _any([col(name).isNull() for name in columns])


def is_not_one_of(column: str, values: Collection) -> Column:
    """Return whether the column is null or not in ``values``."""
    return ~coalesce(col(column).isin(*values), lit(False))


def is_out_of_range(
    column: str, least: float | None = None, most: float | None = None
) -> Column:
    """Return whether the column is null or outside the given inclusive bounds."""
    value = col(column)
    return _any([value.isNull(), value < least, value > most])


def has_increase(*columns: str) -> Column:
    """Return whether any column exceeds the previous one, ignoring comparisons with null."""
    return _any(
        [col(current) > col(previous) for previous, current in pairwise(columns)]
    )


def count_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count the rows that violate each named rule, in a single pass."""
    counts = df.agg(*[count_if(rule).alias(name) for name, rule in rules.items()])
    return counts.unpivot([], list(rules), "check_name", "violations")


def count_duplicate_keys(
    df: DataFrame, check_name: str, keys: Sequence[str]
) -> DataFrame:
    """Count the values of ``keys`` that appear in more than one row."""
    return count_violations(df.groupBy(*keys).count(), {check_name: col("count") > 1})


def report(*counts: DataFrame) -> DataFrame:
    """Combine violation counts into one row per check, with a ``passed`` flag."""
    return reduce(DataFrame.unionByName, counts).withColumn(
        "passed", col("violations") == 0
    )


def _any(conditions: Sequence[Column]) -> Column:
    # Unlike OR, greatest() skips null conditions.
    return greatest(lit(False), *conditions)
