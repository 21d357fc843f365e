"""Brand groups, store fixtures and the franchise flag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yoydash.config import ReportConfig
from yoydash.functions.columns import brand_key, clean_brand, contains_text
from yoydash.functions.joins import bounded_broadcast

FIXTURE_FLAGS = ("wine_fixture", "pb_rack", "breezer_cooler", "standing_cooler")


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace nulls in the named columns with their default values; other columns are untouched."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def conform_columns(df: DataFrame, renames: dict[str, str], columns: tuple[str, ...] | None = None) -> DataFrame:
    """Rename source columns to reporting names and keep ``columns`` (all, if not given), in order."""
    out = df.withColumnsRenamed(renames)
    return out.select(*columns) if columns else out


def with_brand_key(df: DataFrame, config: ReportConfig) -> DataFrame:
    """Add ``brand_desc``: the manufacturer for Beer, else the (already trimmed) brand."""
    return df.withColumn("brand_desc", brand_key(config))


def enrich_brand(df: DataFrame, brand_mapping: DataFrame, config: ReportConfig) -> DataFrame:
    """Left-join brand groups on brand key, country and category; misses become ``Other``.

    Every matching mapping row yields a row, so duplicated mapping keys multiply
    sales; ``validate_lookups`` reports them.
    """
    mapping = bounded_broadcast(
        conform_columns(brand_mapping, {"category": "unified_category"},
                        ("brand_desc", "country", "unified_category", "brand_group")),
        config.broadcast_max_rows)
    joined = df.join(mapping, ["brand_desc", "country", "unified_category"], "left")
    return fill_defaults(joined, {"brand_group": config.brand_group_default})


def site_lines(sales: DataFrame, brand_mapping: DataFrame, config: ReportConfig) -> DataFrame:
    """Sales lines without the product details that make no difference to their site.

    A site's units depend on a brand only where the mapping lists it more than
    once and so multiplies its sales, and on a description only through the
    touch-button text. Without the rest, far fewer sums describe a site-week.
    """
    keys = ["brand_desc", "country", "unified_category"]
    repeated = bounded_broadcast(
        conform_columns(brand_mapping, {"category": "unified_category"}, tuple(keys))
        .groupBy(*keys).agg((F.count(F.lit(1)) > 1).alias("_repeated")).where("_repeated"), config.broadcast_max_rows)
    keyed = with_brand_key(sales.withColumn("brand", clean_brand()), config).join(repeated, keys, "left")
    brand = F.when(F.col("_repeated"), F.col("brand_desc"))
    touch_button = F.when(contains_text("item_desc", config.touch_button_text), F.lit(config.touch_button_text))
    return (keyed.withColumns({"brand": brand, "manufacturer": brand, "item_desc": touch_button})
            .drop("brand_desc", "_repeated"))


def enrich_fixtures(df: DataFrame, site_fixture: DataFrame, config: ReportConfig) -> DataFrame:
    """Left-join store fixtures on site; missing flags become ``No``, group the text ``None``."""
    fixtures = bounded_broadcast(
        site_fixture.select("site_number", *FIXTURE_FLAGS, "fixture_group"), config.broadcast_max_rows)
    joined = df.join(fixtures, ["site_number"], "left")
    defaults = {flag: config.fixture_flag_default for flag in FIXTURE_FLAGS}
    defaults["fixture_group"] = config.fixture_group_default
    return fill_defaults(joined, defaults)


def franchise_site_ids(franchise: DataFrame) -> DataFrame:
    return franchise.select("site_number").where(F.col("site_number").isNotNull()).distinct()


def franchise_flag(df: DataFrame, franchise: DataFrame, config: ReportConfig) -> DataFrame:
    """Add ``franchise_flag``: ``Y`` if the site is a franchise under any region, else ``N``."""
    ids = bounded_broadcast(franchise_site_ids(franchise).withColumn("_is_franchise", F.lit(True)),
                            config.broadcast_max_rows)
    return (df.join(ids, ["site_number"], "left")
            .withColumn("franchise_flag", F.when(F.col("_is_franchise"), "Y").otherwise("N"))
            .drop("_is_franchise"))
