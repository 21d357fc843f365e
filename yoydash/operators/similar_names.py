"""Suggest brand groups for unmapped brands from names that differ by a few characters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plain_name(name: Column) -> Column:
    """``name`` in lower case without white space at its ends."""
    return F.lower(F.trim(name, F.lit(" \t\r\n")))


def shortened(name: Column, most: int) -> Column:
    """``name`` and all that is left of it after taking out up to ``most`` characters."""
    def without_one(text: Column) -> Column:
        places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))

    found = F.array(name)
    for _ in range(most):
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, without_one))))
    return F.when(name.isNotNull(), found)


def brand_mapping_suggestions(gaps: DataFrame, brand_mapping: DataFrame, most: int = 2) -> DataFrame:
    """The most similar mapped brand of the same category for each row of ``gaps``, at most ``most`` edits away.

    Names within that distance become equal once up to ``most`` characters are
    taken out of each, so an equality join on the shortened names finds all
    candidates without comparing every pair of a category.
    """
    gap = ["brand_desc", "country", "unified_category", "sales_cy"]
    asked = gaps.select(*gap, plain_name(F.col("brand_desc")).alias("name"))
    asked = asked.select("*", F.explode_outer(shortened(F.col("name"), most)).alias("short"))
    mapped = (brand_mapping.select("category", F.struct("brand_desc", "country", "brand_group").alias("mapped"),
                                   plain_name(F.col("brand_desc")).alias("mapped_name")).distinct())
    mapped = mapped.select("*", F.explode(shortened(F.col("mapped_name"), most)).alias("mapped_short"))
    distance = F.levenshtein("name", "mapped_name")
    candidate = F.when(distance <= most, F.struct(
        distance.alias("distance"), (~F.col("country").eqNullSafe(F.col("mapped.country"))).alias("abroad"), "mapped"))
    return (asked.join(mapped, (F.col("unified_category") == F.col("category")) & (F.col("short") == F.col("mapped_short")), "left")
            .groupBy(*gap).agg(F.min(candidate).alias("best"))
            .select(*gap, F.col("best.mapped.brand_desc").alias("suggested_brand"),
                    F.col("best.mapped.country").alias("suggested_country"),
                    F.col("best.mapped.brand_group").alias("suggested_group"), "best.distance"))
