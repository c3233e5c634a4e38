"""Crimes and police stations on a planar map.

Points are crime rows with a usable location (both coordinates present, not NaN, not 0);
stations need both coordinates present and not NaN. Both sides are projected to metres with
the same equirectangular formula before any distance is taken. The stations are a small,
fixed table: they reach every task as one broadcast array row (size checked by the
operator), so the crime rows are never shuffled to be paired with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.geo import project_x, project_y, usable_point, usable_site
from blotter.operators.kmeans import kmeans_from
from blotter.operators.nearest import nearest_site_per_key, site_distances
from blotter.operators.shares import percentage
from blotter.plans.sqlparts import round_half_up
from blotter.sources.tables import crime_reports, read_table

QUANTILE_ACCURACY = 10000


def projected_points(crimes: DataFrame, *extra: str) -> DataFrame:
    """Crime rows with a usable location and their planar coordinates x, y in metres."""
    return crimes.filter(usable_point("LAT", "LON")).select(
        "DR_NO", *extra, "LAT", "LON", project_x("LON").alias("x"), project_y("LAT").alias("y")
    )


def projected_stations(stations: DataFrame) -> DataFrame:
    """Stations with usable coordinates (X longitude, Y latitude) projected to metres."""
    return stations.filter(usable_site("Y", "X")).select(
        "DIVISION", "PREC", project_x("X").alias("x"), project_y("Y").alias("y")
    )


def nearest_per_report(
    crimes: DataFrame, stations: DataFrame, point_extra: tuple[str, ...] = (), site_extra: tuple[str, ...] = ()
) -> DataFrame:
    """One row per distinct DR_NO with a usable row: ``division`` and ``distance`` of the
    nearest station over all the report's rows (equal distances to the smaller division),
    plus ``point_extra`` columns of the row giving that pair and ``site_extra`` of the station."""
    pts = projected_points(crimes, *point_extra)
    sites = projected_stations(stations)
    best = nearest_site_per_key(
        pts, sites, ["DR_NO"], label="DIVISION", site_extra=site_extra, point_extra=point_extra
    )
    return best.select(
        "DR_NO",
        F.col("nearest.label").alias("division"),
        F.col("nearest.distance").alias("distance"),
        *[F.col(f"nearest.{c}").alias(c) for c in (*site_extra, *point_extra)],
    )


def station_summary(crimes: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station: mean distance (metres, 3 places) and count of the reports nearest to it."""
    return (
        nearest_per_report(crimes, stations)
        .groupBy("division")
        .agg(F.round(F.avg("distance"), 3).alias("average_distance"), F.count("DR_NO").alias("#"))
        .orderBy(F.desc("#"), "division")
    )


def station_by_crime_type(crimes: DataFrame, stations: DataFrame) -> DataFrame:
    return (
        nearest_per_report(crimes, stations, point_extra=("CRM_CD",))
        .groupBy("division", "CRM_CD")
        .agg(F.count(F.lit(1)).alias("reports"))
    )


def area_mismatch(crimes: DataFrame, stations: DataFrame) -> DataFrame:
    """Per patrol area: reports whose nearest station belongs to another precinct."""
    nearest = nearest_per_report(crimes, stations, point_extra=("AREA",), site_extra=("PREC",))
    mismatched = F.col("PREC").isNull() | (F.col("PREC") != F.col("AREA"))
    return (
        nearest.groupBy("AREA")
        .agg(F.count(F.lit(1)).alias("reports"), F.count_if(mismatched).alias("mismatched"))
        .withColumn("Percentage", percentage(F.col("mismatched"), F.col("reports")))
    )


def distance_quantiles(crimes: DataFrame, stations: DataFrame) -> DataFrame:
    q = F.percentile_approx("distance", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        nearest_per_report(crimes, stations)
        .groupBy("division")
        .agg(F.count(F.lit(1)).alias("reports"), q.alias("q"))
        .select("division", "reports", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def all_distances(crimes: DataFrame, stations: DataFrame) -> DataFrame:
    """Every (usable crime row, usable station row) pair with its distance in metres."""
    pairs = site_distances(projected_points(crimes), projected_stations(stations), label="DIVISION")
    return pairs.select("DR_NO", "DIVISION", "distance")


def hotspots(spark: SparkSession, crimes: DataFrame, stations: DataFrame, max_rounds: int = 50) -> DataFrame:
    """k-means hot-spot centres, one per station division, started at the stations."""
    starts = (
        projected_stations(stations)
        .groupBy("DIVISION")
        .agg(F.min(F.struct("x", "y")).alias("at"))
        .collect()
    )
    # One start per division (bounded by the station table, which is checked by the caller's
    # data contract to be small); a division listed twice starts at its smaller position.
    centres = [(r["DIVISION"], r["at"]["x"], r["at"]["y"]) for r in starts]
    result = kmeans_from(spark, projected_points(crimes).select("x", "y"), centres, max_rounds=max_rounds)
    return result.withColumnRenamed("label", "division")


# Runners over a folder of tables.

def _inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return crime_reports(spark, base), read_table(spark, base, "police_stations")


def crime_points_projected(spark: SparkSession, base: str) -> DataFrame:
    return projected_points(crime_reports(spark, base))


def crime_station_distances(spark: SparkSession, base: str) -> DataFrame:
    return all_distances(*_inputs(spark, base))


def nearest_station_per_crime(spark: SparkSession, base: str) -> DataFrame:
    return nearest_per_report(*_inputs(spark, base))


def nearest_station_summary(spark: SparkSession, base: str) -> DataFrame:
    return station_summary(*_inputs(spark, base))


def nearest_station_by_crime_type(spark: SparkSession, base: str) -> DataFrame:
    return station_by_crime_type(*_inputs(spark, base))


def station_area_mismatch(spark: SparkSession, base: str) -> DataFrame:
    return area_mismatch(*_inputs(spark, base))


def approx_distance_quantiles_per_station(spark: SparkSession, base: str) -> DataFrame:
    return distance_quantiles(*_inputs(spark, base))


def crime_hotspot_kmeans(spark: SparkSession, base: str) -> DataFrame:
    return hotspots(spark, *_inputs(spark, base))


# The same results in DuckDB SQL (project first, then subtract, exactly as the jobs do).

_POINTS = """
WITH c AS (SELECT * FROM crimes_2010_2019 UNION ALL SELECT * FROM crimes_2020_2025),
p AS (SELECT *, 6371000e0 * radians(LON) * cos(radians(34.05e0)) AS x, 6371000e0 * radians(LAT) AS y
      FROM c WHERE LAT IS NOT NULL AND LON IS NOT NULL AND NOT isnan(LAT) AND NOT isnan(LON)
      AND LAT <> 0 AND LON <> 0),
s AS (SELECT DIVISION, PREC, 6371000e0 * radians(X) * cos(radians(34.05e0)) AS sx, 6371000e0 * radians(Y) AS sy
      FROM police_stations WHERE X IS NOT NULL AND Y IS NOT NULL AND NOT isnan(X) AND NOT isnan(Y))
"""

_NEAREST = _POINTS + """,
d AS (SELECT p.DR_NO, p.CRM_CD, p.AREA, s.DIVISION, s.PREC, sqrt(pow(p.x - s.sx, 2) + pow(p.y - s.sy, 2)) AS distance
      FROM p CROSS JOIN s),
n AS (SELECT *, row_number() OVER (PARTITION BY DR_NO ORDER BY distance, DIVISION, PREC, CRM_CD, AREA) AS rn FROM d)
"""

CRIME_POINTS_PROJECTED_SQL = _POINTS + "SELECT DR_NO, LAT, LON, x, y FROM p\n"

CRIME_STATION_DISTANCES_SQL = _POINTS + """
SELECT p.DR_NO, s.DIVISION, sqrt(pow(p.x - s.sx, 2) + pow(p.y - s.sy, 2)) AS distance FROM p CROSS JOIN s
"""

NEAREST_STATION_PER_CRIME_SQL = _NEAREST + """
SELECT DR_NO, DIVISION AS division, distance FROM n WHERE rn = 1
"""

NEAREST_STATION_SUMMARY_SQL = _NEAREST + f"""
SELECT DIVISION AS division, {round_half_up('avg(distance)', 3)} AS average_distance,
       CAST(count(DR_NO) AS BIGINT) AS "#"
FROM n WHERE rn = 1 GROUP BY 1 ORDER BY "#" DESC, division
"""

NEAREST_STATION_BY_CRIME_TYPE_SQL = _NEAREST + """
SELECT DIVISION AS division, CRM_CD, CAST(count(*) AS BIGINT) AS reports FROM n WHERE rn = 1 GROUP BY 1, 2
"""

STATION_AREA_MISMATCH_SQL = _NEAREST + f"""
, g AS (SELECT AREA, count(*) AS reports,
               count(*) FILTER (WHERE PREC IS NULL OR PREC <> AREA) AS mismatched FROM n WHERE rn = 1 GROUP BY 1)
SELECT AREA, CAST(reports AS BIGINT) AS reports, CAST(mismatched AS BIGINT) AS mismatched,
       {round_half_up('100e0 * mismatched / reports', 2)} AS Percentage
FROM g
"""
