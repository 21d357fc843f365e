"""Join helpers that decide broadcasting from a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only if it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows of the (small) lookup. Past the
    bound the frame is returned unhinted, so Spark plans a shuffle join and AQE
    can still switch to a broadcast at run time if the real size allows it.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
