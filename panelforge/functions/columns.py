"""Column expressions shared by the operators.

All of these are built-in Spark SQL expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL: Spark orders NaN above every number, which would
    otherwise win every max and poison every mean."""
    x = col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def month_end(c: str | Column) -> Column:
    """The last day of the date's month."""
    return F.last_day(col(c))


def log_target(c: str | Column) -> Column:
    """ln(y) for y > 0, negative infinity at 0, NULL below 0 or for NULL."""
    y = col(c)
    return (F.when(y > 0, F.log(y))
            .when(y == 0, F.lit(float("-inf")))
            .otherwise(F.lit(None).cast("double")))


def seasonal_phase(position: str | Column, period: int = 12) -> Column:
    """sin(2*pi*position/period): the single sine seasonality feature."""
    return F.sin(F.lit(2.0 * math.pi) * col(position).cast("double") / F.lit(float(period)))


def model_alias(c: str | Column) -> Column:
    """Report column alias of a model name: upper case, with every character
    outside A-Z, a-z, 0-9 and _ replaced by an underscore."""
    return F.upper(F.regexp_replace(col(c), "[^A-Za-z0-9_]", "_"))


def month_ends_after(origin: str | Column, step: str | Column) -> Column:
    """Month end ``step`` months after the month end of ``origin`` (step >= 1).

    A mid-month origin rolls to the end of its own month at step 1, the rule of
    a month-end date range that starts the day after the origin."""
    first = F.last_day(F.date_add(col(origin), 1))
    return F.last_day(F.add_months(first, col(step) - 1))
