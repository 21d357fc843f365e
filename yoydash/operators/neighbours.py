"""Each site beside the nearest sites that traded in both years.

Sites are placed on the unit sphere and sorted into cubes. A site looks for
neighbours in its own cube and the 26 around it, which hold everything within
one edge length. Sites that find too few there go on to larger cubes, so dense
areas are settled in small ones and no site meets all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yoydash.functions.columns import activity_status
from yoydash.sources.sinks import materialize

EARTH_KM = 6371.0

#: Edge lengths of the cubes in turn, in radii; two reach everywhere.
EDGES = (0.002, 0.02, 0.2, 2.0)


def site_activity(weekly: DataFrame) -> DataFrame:
    """Per site: trading status over all categories, sales of both years and its latest valid position."""
    position = F.when(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180),
                      F.struct("week_end_date", (-F.col("latitude")).alias("south"), (-F.col("longitude")).alias("west")))
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)").alias(c)
    return (weekly.groupBy("site_number")
            .agg(F.sum("units_cy").alias("cy"), F.sum("units_py").alias("py"), money("sales_cy"), money("sales_py"), F.max(position).alias("at"))
            .select("site_number", activity_status(F.col("cy"), F.col("py")).alias("same_site"), "sales_cy", "sales_py",
                    (-F.col("at.south")).alias("latitude"), (-F.col("at.west")).alias("longitude")))


def distance_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Along the surface of a sphere."""
    half = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), 2)
    inside = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(F.lit(1.0), inside)))


def cube(edge: float, steps: tuple[int, ...] = (0,)) -> Column:
    """The cubes at each combination of ``steps`` from a site's own along the three axes."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    x, y, z = (F.floor(a / edge) for a in axes)
    return F.array(*[F.struct((x + i).alias("x"), (y + j).alias("y"), (z + k).alias("z")) for i in steps for j in steps for k in steps])


def nearest_comparable_sites(activity: DataFrame, count: int = 5) -> DataFrame:
    """The ``count`` nearest other sites with status ``Same Site`` for every site with a position.

    Ties go to the smaller site number; with fewer such sites all are returned.
    """
    sites = materialize(activity.where("latitude IS NOT NULL"))
    # Of sites at the very same place only the first few can be anyone's neighbours.
    there = Window.partitionBy("latitude", "longitude").orderBy("site_number")
    comparable = materialize(
        sites.where("same_site = 'Same Site'").withColumn("_n", F.row_number().over(there)).where(F.col("_n") <= count + 1)
        .select(F.col("site_number").alias("neighbour_site"), "latitude", "longitude",
                F.col("sales_cy").alias("neighbour_sales_cy"), F.col("sales_py").alias("neighbour_sales_py")))
    nearest = Window.partitionBy("site_number").orderBy("distance_km", "neighbour_site")
    found, open_sites = None, sites
    for edge in EDGES:
        held = comparable.select(F.explode(cube(edge)).alias("cube"), "neighbour_site", F.col("latitude").alias("_lat"),
                                 F.col("longitude").alias("_lon"), "neighbour_sales_cy", "neighbour_sales_py")
        met = (open_sites.withColumn("cube", F.explode(cube(edge, (-1, 0, 1)))).join(held, "cube")
               .where("site_number != neighbour_site")
               .withColumn("distance_km", distance_km("latitude", "longitude", "_lat", "_lon")))
        last = edge == EDGES[-1]
        if not last:  # farther ones may be hidden in cubes that were not searched
            met = met.where(F.col("distance_km") < edge * EARTH_KM)
        ranked = (met.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= count)
                  .withColumn("_found", F.count("*").over(Window.partitionBy("site_number"))))
        settled = materialize(ranked if last else ranked.where(F.col("_found") == count))
        found = settled if found is None else found.unionByName(settled)
        open_sites = materialize(open_sites.join(settled.select("site_number").distinct(), "site_number", "left_anti"))
        if open_sites.isEmpty():
            break
    return found.select("site_number", "same_site", "rank", "neighbour_site", "distance_km", "sales_cy", "sales_py",
                        "neighbour_sales_cy", "neighbour_sales_py")
