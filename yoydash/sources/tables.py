"""Source tables: names, declared schemas and required columns.

A refresh reads seven tables: the point-of-sale lines, the site master, a
three-table fiscal calendar, the brand-group mapping and the store fixtures.
Each read checks that the columns the pipeline uses are present, so a renamed
upstream column fails the run up front instead of producing empty tables.
"""

from __future__ import annotations

import dataclasses
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POS_SALES_SCHEMA = T.StructType([
    T.StructField("sale_line_id", T.LongType()),
    T.StructField("site_number", T.LongType()),
    T.StructField("region", T.IntegerType()),
    T.StructField("business_unit", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("business_date", T.DateType()),
    T.StructField("week_end_date", T.DateType()),
    T.StructField("fiscal_year", T.IntegerType()),
    T.StructField("fiscal_week", T.IntegerType()),
    T.StructField("unified_department", T.StringType()),
    T.StructField("unified_category", T.StringType()),
    T.StructField("unified_sub_category", T.StringType()),
    T.StructField("department_desc", T.StringType()),
    T.StructField("category_desc", T.StringType()),
    T.StructField("sub_category_desc", T.StringType()),
    T.StructField("product_key", T.LongType()),
    T.StructField("upc", T.StringType()),
    T.StructField("item_desc", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("manufacturer", T.StringType()),
    T.StructField("size_desc", T.StringType()),
    T.StructField("package_qty", T.DoubleType()),
    T.StructField("environment_name", T.StringType()),
    T.StructField("promotion_key", T.LongType()),
    T.StructField("promotion_id", T.StringType()),
    T.StructField("promotion_desc", T.StringType()),
    T.StructField("promotion_type", T.StringType()),
    T.StructField("single_units", T.DoubleType()),
    T.StructField("sales_usd", T.DecimalType(18, 2)),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "pos_sales": tuple(f.name for f in POS_SALES_SCHEMA.fields),
    "site_info": ("site_number", "region_id", "division_desc", "bu_simplified_name"),
    "calendar_date": ("calendar_date", "fiscal_week_key"),
    "fiscal_week": ("fiscal_week_key", "fiscal_period_key", "fiscal_week_end_date", "fiscal_week_number"),
    "fiscal_period": ("fiscal_period_key", "fiscal_year_key"),
    "brand_mapping": ("brand_desc", "country", "category", "brand_group"),
    "site_calendar": ("site_number", "from_date", "to_date", "status"),
    "site_change": ("site_number", "effective_date", "business_unit", "region", "market", "received_at"),
    "weekly_ledger": ("site_number", "week_end_date", "sales_usd"),
    "site_fixture": ("site_number", "wine_fixture", "pb_rack", "breezer_cooler", "standing_cooler",
                     "fixture_group"),
}


class MissingColumnsError(ValueError):
    pass


def check_columns(df: DataFrame, name: str, required: tuple[str, ...] | None = None) -> DataFrame:
    required = REQUIRED_COLUMNS.get(name, ()) if required is None else required
    present = {c.lower() for c in df.columns}
    missing = [c for c in required if c.lower() not in present]
    if missing:
        raise MissingColumnsError(f"table {name} lacks required columns {missing}")
    return df


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one source table stored as ``{base_dir}/{name}.parquet`` and check its columns."""
    return check_columns(spark.read.parquet(table_path(base_dir, name)), name)


def declared_sales(df: DataFrame) -> DataFrame:
    """Sales lines under the declared schema; a missing column fails."""
    check_columns(df, "pos_sales")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in POS_SALES_SCHEMA.fields])


def read_pos_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return declared_sales(spark.read.parquet(table_path(base_dir, "pos_sales")))


@dataclasses.dataclass(frozen=True)
class Sources:
    """The seven inputs of a refresh."""

    pos_sales: DataFrame
    site_info: DataFrame
    calendar_date: DataFrame
    fiscal_week: DataFrame
    fiscal_period: DataFrame
    brand_mapping: DataFrame
    site_fixture: DataFrame

    def replace(self, **changes: DataFrame) -> "Sources":
        return dataclasses.replace(self, **changes)


def read_sources(spark: SparkSession, base_dir: str) -> Sources:
    return Sources(
        pos_sales=read_pos_sales(spark, base_dir),
        site_info=read_table(spark, base_dir, "site_info"),
        calendar_date=read_table(spark, base_dir, "calendar_date"),
        fiscal_week=read_table(spark, base_dir, "fiscal_week"),
        fiscal_period=read_table(spark, base_dir, "fiscal_period"),
        brand_mapping=read_table(spark, base_dir, "brand_mapping"),
        site_fixture=read_table(spark, base_dir, "site_fixture"),
    )


def catalog_sources(spark: SparkSession, names: dict[str, str]) -> Sources:
    """The seven inputs read by catalog name; ``names`` maps each field of ``Sources`` to its table."""
    found = {f.name: check_columns(spark.table(names[f.name]), f.name) for f in dataclasses.fields(Sources)}
    return Sources(**{**found, "pos_sales": declared_sales(found["pos_sales"])})
