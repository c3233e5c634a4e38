"""Crime codes compared by how the crimes are committed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans.sqlparts import CRIMES
from blotter.sources.tables import crime_reports


def similar_codes(crimes: DataFrame) -> DataFrame:
    """Pairs of crime codes with alike method codes: how many they share, and the cosine of their weights, most alike first.

    A method code weighs the more for a crime code the more of its reports have it and the fewer others do.
    Codes meet over the method codes that they share, so pairs without any are never made.
    """
    methods = F.filter(F.split("MOCODES", r"\s+"), lambda code: code != "")
    used = crimes.select("DR_NO", "CRM_CD", F.explode(methods).alias("method")).distinct()
    reports = used.select("DR_NO").distinct().agg(F.count("*").alias("all_reports"))  # one row
    by_method = used.select("DR_NO", "method").distinct().groupBy("method").agg(F.count("*").alias("having"))
    weight = F.col("n") * F.ln(F.col("all_reports") / F.col("having"))
    weights = (
        used.filter("CRM_CD is not null").groupBy("CRM_CD", "method").agg(F.count("*").alias("n"))
        .join(by_method, "method").crossJoin(F.broadcast(reports))
        .select("CRM_CD", "method", weight.alias("weight"))
    )
    lengths = weights.groupBy("CRM_CD").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    a, b = weights.join(lengths, "CRM_CD").alias("a"), weights.join(lengths, "CRM_CD").alias("b")
    return (
        a.join(b, (F.col("a.method") == F.col("b.method")) & (F.col("a.CRM_CD") < F.col("b.CRM_CD")))
        .groupBy(F.col("a.CRM_CD").alias("code_a"), F.col("b.CRM_CD").alias("code_b"))
        .agg(
            F.count("*").alias("common"),
            (F.sum(F.col("a.weight") * F.col("b.weight")) / F.first(F.col("a.length") * F.col("b.length"))).alias("similarity"),
        )
        .filter("similarity > 0")
        .orderBy(F.desc("similarity"), "code_a", "code_b")
    )


def similar_crime_types(spark: SparkSession, base: str) -> DataFrame:
    """Crime codes whose crimes are committed in similar ways."""
    return similar_codes(crime_reports(spark, base))


SIMILAR_CRIME_TYPES_SQL = f"""
WITH used AS (
  SELECT DISTINCT DR_NO, CRM_CD, m FROM (SELECT DR_NO, CRM_CD, unnest(regexp_split_to_array(MOCODES, '\\s+')) AS m FROM ({CRIMES})) WHERE m != ''
),
d AS (SELECT m, count(DISTINCT DR_NO) AS d FROM used GROUP BY m),
w AS (
  SELECT CRM_CD, m, count(DISTINCT DR_NO) * ln((SELECT count(DISTINCT DR_NO) FROM used) / d::DOUBLE) AS w
  FROM used JOIN d USING (m) WHERE CRM_CD IS NOT NULL GROUP BY CRM_CD, m, d
),
l AS (SELECT CRM_CD, sqrt(sum(w * w)) AS l FROM w GROUP BY ALL)
SELECT * FROM (
  SELECT a.CRM_CD AS code_a, b.CRM_CD AS code_b, count(*) AS common, sum(a.w * b.w) / nullif(any_value(la.l * lb.l), 0) AS similarity
  FROM w a JOIN w b ON a.m = b.m AND a.CRM_CD < b.CRM_CD JOIN l la ON la.CRM_CD = a.CRM_CD JOIN l lb ON lb.CRM_CD = b.CRM_CD
  GROUP BY ALL
) WHERE similarity > 0
"""
