"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yoydash.sources.sinks import materialize


def _links(rows: DataFrame) -> DataFrame:
    """Distinct links from a larger to a smaller id."""
    return rows.where("hi != lo").distinct()


def _hang_larger(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest one."""
    both = links.union(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo"))).toDF("node", "next")
    least = both.groupBy(F.col("node").alias("of")).agg(F.min("next").alias("least"))
    return _links(both.join(least, F.col("node") == F.col("of")).where("next > node")
                  .select(F.col("next").alias("hi"), F.least("node", "least").alias("lo")))


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy(F.col("hi").alias("of")).agg(F.min("lo").alias("least"))
    return _links(links.join(least, F.col("hi") == F.col("of")).select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
                  .union(least))


def connected_components(links: DataFrame) -> DataFrame:
    """``member`` and ``component``, the smallest id it is linked to over any number of steps.

    ``links`` has two id columns. Only members of a component other than its
    smallest one are listed. The two steps alternate until nothing changes; each
    combines before it shuffles and joins on ids, so a node with very many
    links is split like any skewed join. The driver sees only a count and a
    check sum of the links.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    links = materialize(_links(links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))))
    before = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if now == before or not now[0]:
            return links.toDF("member", "component")
        before = now
        links = materialize(_hang_smaller(_hang_larger(links)))
