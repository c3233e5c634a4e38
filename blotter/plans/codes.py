"""Code tables: one agreed description per code, stored apart from the crimes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans.sqlparts import CRIMES
from blotter.session import new_work_dir
from blotter.sources.files import write_parquet
from blotter.sources.tables import crime_reports

# Each list of codes, with the columns of its codes and descriptions.
CODE_LISTS = {
    "area": ("AREA", "AREA_NAME"),
    "crime": ("CRM_CD", "CRM_CD_DESC"),
    "premise": ("PREMIS_CD", "PREMIS_DESC"),
    "weapon": ("WEAPON_USED_CD", "WEAPON_DESC"),
    "status": ("STATUS", "STATUS_DESC"),
}


def code_tables(crimes: DataFrame) -> DataFrame:
    """One row per list and code: its most frequent description, how many spellings it has, and its rows.

    Of equally frequent descriptions the first in character order counts; a code that is never described has a null. All
    lists are counted in one scan, and each task first adds up its own rows.
    """
    entries = F.array(*(
        F.struct(F.lit(name).alias("list"), F.col(code).cast("string").alias("code"), F.col(text).alias("description"))
        for name, (code, text) in CODE_LISTS.items()
    ))
    spellings = crimes.select(F.inline(entries)).filter("code is not null").groupBy("list", "code", "description").agg(F.count("*").alias("rows"))
    usual = F.min(F.when(F.col("description").isNotNull(), F.struct(-F.col("rows"), "description")))["description"]
    return spellings.groupBy("list", "code").agg(
        usual.alias("description"), F.count("description").alias("spellings"), F.sum("rows").alias("rows")
    )


def without_descriptions(crimes: DataFrame) -> DataFrame:
    """Every row and column of ``crimes``, with descriptions only where the code is null."""
    return crimes.withColumns({text: F.when(F.col(code).isNull(), F.col(text)) for code, text in CODE_LISTS.values()})


def with_descriptions(slim: DataFrame, codes: DataFrame) -> DataFrame:
    """The stored crimes with the agreed description of each code; rows without a code keep their own."""
    columns = slim.columns
    for name, (code, text) in CODE_LISTS.items():
        known = codes.filter(F.col("list") == name).select(F.col("code").alias("_code"), F.col("description").alias("_description"))
        slim = (
            slim.join(known, F.col(code).cast("string") == F.col("_code"), "left")
            .withColumn(text, F.coalesce("_description", text)).drop("_code", "_description")
        )
    return slim.select(columns)


def split_off_codes(crimes: DataFrame, codes_path: str, crimes_path: str) -> DataFrame:
    """Write the code tables (a folder per list) and the slim crime table to new folders; returns the stored code tables."""
    write_parquet(code_tables(crimes), codes_path, partition_by=["list"], mode="errorifexists")
    write_parquet(without_descriptions(crimes), crimes_path, mode="errorifexists")
    schema = "code string, description string, spellings bigint, rows bigint, list string"
    return crimes.sparkSession.read.schema(schema).parquet(codes_path).select("list", "code", "description", "spellings", "rows")


def crime_code_tables(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Split the crime log into a slim table and code tables under ``out``; returns the code tables."""
    out = out or new_work_dir(spark, "codes")
    return split_off_codes(crime_reports(spark, base), f"{out}/codes", f"{out}/crimes")


CRIME_CODE_TABLES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS list, CAST({code} AS VARCHAR) AS code,
  (SELECT {text} FROM ({CRIMES}) d WHERE d.{code} = c.{code} AND {text} IS NOT NULL GROUP BY {text} ORDER BY count(*) DESC, {text} LIMIT 1) AS description,
  count(DISTINCT {text}) AS spellings, count(*) AS rows
FROM ({CRIMES}) c WHERE {code} IS NOT NULL GROUP BY {code}"""
    for name, (code, text) in CODE_LISTS.items()
)
