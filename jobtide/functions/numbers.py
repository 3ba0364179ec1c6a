"""Salary parsing and range midpoint calculation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

_DECIMAL_PATTERN = r"\A\s*+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*+\z"


def parse_decimal(text: Column) -> Column:
    """Parse `text` as a finite double, or null if invalid. A plain cast also accepts "NaN" and "7d"."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def pay() -> Column:
    """Return the midpoint of a posting's salary range; null unless 0 < salary_min <= salary_max."""
    salary_min = col("salary_min")
    salary_max = col("salary_max")
    return when(
        (salary_min > 0) & (salary_min <= salary_max), (salary_min + salary_max) / 2
    )
