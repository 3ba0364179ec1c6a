"""Window specifications for small, aggregated DataFrames."""

from pyspark.sql import Column, Window
from pyspark.sql.window import WindowSpec


def global_window(*order_cols: Column | str) -> WindowSpec:
    """Return an unpartitioned window, for data already aggregated to one row per run, role or skill."""
    return Window.orderBy(*order_cols) if order_cols else Window.partitionBy()
