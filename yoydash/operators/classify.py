"""Touch-button share, liquor qualification and same-site status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yoydash.config import ReportConfig
from yoydash.functions.columns import activity_status, contains_text, ratio, share_qualifies

STATUS_KEYS = ("site_number", "week_end_date", "unified_category", "unified_sub_category")


def tb_share(weekly: DataFrame, config: ReportConfig, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Per site, week, category and sub-category: measure totals and touch-button sales.

    Touch-button lines are those whose description contains the configured text;
    their share of each year's sales is 0 when that year's sales are 0 or null.
    Null sums are reported as 0.
    """
    tb = contains_text("item_desc", config.touch_button_text)
    zero = F.lit(0).cast("decimal(38,2)")
    keys = (*extra_keys, *STATUS_KEYS)
    sums = (weekly.groupBy(*keys)
            .agg(F.sum("units_cy").alias("units_cy"),
                 F.sum("units_py").alias("units_py"),
                 F.sum("sales_cy").alias("sales_cy"),
                 F.sum("sales_py").alias("sales_py"),
                 F.sum(F.when(tb, F.col("sales_cy")).otherwise(zero)).alias("tb_sales_cy"),
                 F.sum(F.when(tb, F.col("sales_py")).otherwise(zero)).alias("tb_sales_py")))
    filled = sums.select(
        *keys,
        F.coalesce("units_cy", F.lit(0.0)).alias("units_cy"),
        F.coalesce("units_py", F.lit(0.0)).alias("units_py"),
        *[F.coalesce(c, zero).cast("decimal(38,2)").alias(c)
          for c in ("sales_cy", "sales_py", "tb_sales_cy", "tb_sales_py")])
    return (filled
            .withColumn("tb_prcnt_cy", F.coalesce(ratio(F.col("tb_sales_cy"), F.col("sales_cy")), F.lit(0.0)))
            .withColumn("tb_prcnt_py", F.coalesce(ratio(F.col("tb_sales_py"), F.col("sales_py")), F.lit(0.0))))


def liquor_qualification(shares: DataFrame, config: ReportConfig) -> DataFrame:
    """Add 0/1 flags ``liquor_site_cy`` and ``liquor_site_py`` from exact decimal thresholds."""
    return (shares
            .withColumn("liquor_site_cy",
                        share_qualifies(F.col("sales_cy"), F.col("tb_sales_cy"), config).cast("int"))
            .withColumn("liquor_site_py",
                        share_qualifies(F.col("sales_py"), F.col("tb_sales_py"), config).cast("int")))


def same_site_status(weekly: DataFrame, config: ReportConfig, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Whether each site traded comparably in both years, per week and sub-category.

    Share-rule categories (Liquor) qualify each year on the touch-button rule; a
    group where neither year qualifies is left out. Other categories compare
    unit totals, and zero in both years reads as ``PY Only``.
    """
    flagged = liquor_qualification(tb_share(weekly, config, extra_keys), config)
    cy_ok = F.col("liquor_site_cy") == 1
    py_ok = F.col("liquor_site_py") == 1
    share_status = (F.when(cy_ok & py_ok, "Same Site")
                    .when(cy_ok, "CY Only")
                    .when(py_ok, "PY Only"))
    status = (F.when(F.col("unified_category").isin(*config.share_rule_categories), share_status)
              .otherwise(activity_status(F.col("units_cy"), F.col("units_py"))))
    return (flagged.select(*extra_keys, *STATUS_KEYS, status.alias("same_site"))
            .where(F.col("same_site").isNotNull()))


def attach_status(weekly: DataFrame, status: DataFrame, by_category: bool = False,
                  extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Inner-join status onto weekly rows on week, site and sub-category.

    Without ``by_category`` the category is not compared, so a sub-category name
    shared by two categories in one site-week multiplies rows, as the dashboard
    has always done. Rows with a null sub-category never match and drop out.
    Both sides can be large, so Spark picks the join and AQE splits skewed keys.
    """
    keys = [*extra_keys, "week_end_date", "site_number", "unified_sub_category"]
    if by_category:
        keys.append("unified_category")
    return weekly.join(status.select(*keys, "same_site"), keys, "inner")


def status_by_window(weekly: DataFrame, config: ReportConfig, by_category: bool = False,
                     extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Weekly rows with their same-site status, computed in place with window aggregates.

    Gives the rows of ``attach_status(weekly, same_site_status(weekly))`` without
    computing the weekly comparison twice or joining it back to an aggregate
    of itself. Rows are shuffled once by site, week and sub-category; a window
    per category inside that group computes the status, and each row takes the
    statuses of every category of its group (or of its own category only with
    ``by_category``), so a sub-category name shared by two categories still
    yields one row per status. A group holds at most one status per category,
    so the collected set is bounded by the category scope. Rows with a null
    sub-category, site or week have no status and are dropped.
    """
    group = [*extra_keys, "site_number", "week_end_date", "unified_sub_category"]
    per_category = Window.partitionBy(*group, "unified_category")
    per_group = Window.partitionBy(*group)
    tb = contains_text("item_desc", config.touch_button_text)
    zero = F.lit(0).cast("decimal(38,2)")

    def total(col):
        return F.coalesce(F.sum(col).over(per_category), F.lit(0))

    sales_cy = F.coalesce(F.sum("sales_cy").over(per_category), zero)
    sales_py = F.coalesce(F.sum("sales_py").over(per_category), zero)
    tb_cy = F.coalesce(F.sum(F.when(tb, F.col("sales_cy")).otherwise(zero)).over(per_category), zero)
    tb_py = F.coalesce(F.sum(F.when(tb, F.col("sales_py")).otherwise(zero)).over(per_category), zero)
    cy_ok = share_qualifies(sales_cy, tb_cy, config)
    py_ok = share_qualifies(sales_py, tb_py, config)
    share_status = F.when(cy_ok & py_ok, "Same Site").when(cy_ok, "CY Only").when(py_ok, "PY Only")
    status = (F.when(F.col("unified_category").isin(*config.share_rule_categories), share_status)
              .otherwise(activity_status(total("units_cy"), total("units_py"))))
    # One shuffle on the group keys serves both windows: the per-category window's
    # keys include them, so no second exchange is planned.
    keyed = (weekly.where(F.col("site_number").isNotNull() & F.col("week_end_date").isNotNull()
                          & F.col("unified_sub_category").isNotNull())
             .repartition(*group))
    with_own = keyed.withColumn("_own_status", status)
    if by_category:
        return (with_own.where(F.col("_own_status").isNotNull())
                .withColumnRenamed("_own_status", "same_site"))
    statuses = F.collect_set(F.when(F.col("_own_status").isNotNull(),
                                    F.struct(F.col("unified_category").alias("c"),
                                             F.col("_own_status").alias("s")))).over(per_group)
    return (with_own.withColumn("_statuses", statuses)
            .withColumn("_status", F.explode("_statuses"))
            .withColumn("same_site", F.col("_status.s"))
            .drop("_own_status", "_statuses", "_status"))
