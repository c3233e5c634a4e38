"""CSV and GeoJSON readers and the Parquet/CSV writers used by the jobs."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text with commas or quotes is quoted and edge spaces are kept, so values survive a round trip.
CSV_TEXT = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv_inferred(spark: SparkSession, path: str | Sequence[str], sep: str = ",") -> DataFrame:
    """Headed CSV with column types inferred from the text (one extra pass over the files).

    Several files are read as one table; their headers must agree with the first file's,
    otherwise the read fails rather than aligning values by position.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("enforceSchema", False)
        .option("sep", sep)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .csv(path if isinstance(path, str) else list(path))
    )


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType | str, header: bool = False) -> DataFrame:
    """CSV read with a declared schema (no inference pass); bad values fail the read."""
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_geojson_features(
    spark: SparkSession,
    path: str | Sequence[str],
    properties: Mapping[str, T.DataType],
    with_geometry: bool = False,
) -> DataFrame:
    """One row per feature of GeoJSON FeatureCollection documents, with only the named
    properties parsed (a narrow schema keeps the parser from materialising geometry).

    Each document spans many lines, so one file is read by one task; pass a folder of many
    documents to spread the parse. A truncated or malformed document fails the read.
    The feature rows are repartitioned after the explode so later work is spread evenly.
    """
    prop_type = T.StructType([T.StructField(name, dtype) for name, dtype in properties.items()])
    feature_fields = [T.StructField("type", T.StringType()), T.StructField("properties", prop_type)]
    if with_geometry:
        feature_fields.append(
            T.StructField(
                "geometry",
                T.StructType(
                    [
                        T.StructField("type", T.StringType()),
                        T.StructField("coordinates", T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))),
                    ]
                ),
            )
        )
    schema = T.StructType(
        [
            T.StructField("type", T.StringType()),
            T.StructField("features", T.ArrayType(T.StructType(feature_fields))),
        ]
    )
    docs = (
        spark.read.schema(schema)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .json(path if isinstance(path, str) else list(path))
    )
    features = docs.select(F.explode("features").alias("feature"))
    cols = [F.col(f"feature.properties.{name}").alias(name) for name in properties]
    if with_geometry:
        cols.append(F.col("feature.geometry").alias("geometry"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return features.select(*cols).repartition(parts)


def _check_feature_lines(lines: DataFrame) -> None:
    """Raise unless each file is one document: opening line, features with a comma after each but the last, closing line."""
    at = lambda condition: F.when(F.col(condition), F.col("place"))
    whole = F.try_parse_json(F.when(F.col("opens"), F.concat("line", F.lit("]}"))).otherwise(F.concat(F.lit('{"features":['), "line")))
    files = lines.groupBy("file").agg(
        F.count_if("opens").alias("opened"), F.count_if("closes").alias("closed"),
        F.count_if((F.col("opens") | F.col("closes")) & whole.isNull()).alias("malformed"),
        F.count_if(~F.col("opens") & ~F.col("closes")).alias("features"),
        F.count_if(F.col("ends_list")).alias("without_comma"),
        (F.min("place") == F.min(at("opens"))).alias("opens_first"), (F.max("place") == F.max(at("closes"))).alias("closes_last"),
        F.max(F.when(~F.col("opens") & ~F.col("closes"), F.struct("place", "ends_list")))["ends_list"].alias("last_ends_list"),
    )
    right = (
        "opened = 1 and closed = 1 and malformed = 0 and opens_first and closes_last"
        " and (features = 0 or (without_comma = 1 and last_ends_list))"
    )
    broken = files.filter(f"not coalesce({right}, false)").first()
    if broken:
        raise ValueError(f"not a document with its features on lines of their own: {broken.asDict()}")


def read_geojson_lines(spark: SparkSession, path: str | Sequence[str], properties: Mapping[str, T.DataType]) -> DataFrame:
    """The named properties of every feature of documents whose features stand on lines of their own.

    The first line opens the list of features and the last one closes it, so many tasks can read one document.
    A line may hold several features. Any other layout, a missing comma or a broken feature fails the read. One
    more pass checks the lines.
    """
    line = F.regexp_replace("value", r"^\s+|\s+$", "")
    lines = (
        spark.read.text(path if isinstance(path, str) else list(path))
        .select(
            line.alias("line"), F.col("_metadata.file_path").alias("file"),
            F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("place"),
        )
        .filter("line != ''")
        .withColumns({"opens": F.col("line").rlike(r'^\{.*"features"\s*:\s*\[$'), "closes": F.col("line").rlike(r"^\]\s*(,.*)?\}$")})
        .withColumn("ends_list", ~F.col("opens") & ~F.col("closes") & ~F.endswith("line", F.lit(",")))
    )
    _check_feature_lines(lines)
    fields = T.StructType([T.StructField(name, dtype) for name, dtype in properties.items()])
    # Read as a list, a line cannot hide a second feature behind the first one.
    features = F.from_json(
        F.concat(F.lit("["), F.regexp_replace("line", ",$", ""), F.lit("]")),
        T.ArrayType(T.StructType([T.StructField("properties", fields)])), {"mode": "FAILFAST"},
    )
    return lines.filter(~F.col("opens") & ~F.col("closes")).select(F.explode(features).alias("feature")).select(
        *[F.col(f"feature.properties.{name}").alias(name) for name in properties]
    )


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Write a table as Parquet. ``mode="overwrite"`` replaces what the folder held (for jobs
    whose output is meant to be replaced); ``"errorifexists"`` refuses an existing folder."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "overwrite") -> None:
    """Write a table as CSV part files, one per task (``mode`` as for :func:`write_parquet`).
    Text with commas or quotes is quoted and edge spaces are kept, so values survive a round
    trip."""
    (
        df.write.mode(mode)
        .option("header", header)
        .options(**CSV_TEXT)
        .csv(path)
    )


def write_single_csv(df: DataFrame, path: str, header: bool, sort_cols: Sequence = ()) -> None:
    """Write a table as exactly one CSV file (plus Spark's marker files), replacing the folder.

    One file means one writing task, so this is meant for results and exports whose consumer
    needs a single file. With ``sort_cols`` the rows are written in that order (a range
    shuffle sorts in parallel; the single task then only concatenates).
    Text with commas or quotes is quoted so values survive a round trip.
    """
    out = df.orderBy(*sort_cols).coalesce(1) if sort_cols else df.coalesce(1)
    (
        out.write.mode("overwrite")
        .option("header", header)
        .options(**CSV_TEXT)
        .csv(path)
    )


def _write_part(path: str, starts: Sequence[int]) -> Callable[[int, Iterable], list]:
    """Writes the lines of one partition to their place in the file at ``path``."""

    def write(part: int, lines: Iterable) -> list:
        with open(path, "r+b", buffering=1 << 20) as file:
            file.seek(starts[part])
            for (line,) in lines:
                file.write(line.encode() + b"\n")
            if file.tell() != starts[part + 1]:
                raise RuntimeError(f"the table changed while it was written to {path}")
        return []

    return write


def export_single_csv(stored: DataFrame, path: str) -> None:
    """Write a stored table as exactly one headed CSV file, replacing the folder, with many tasks at once.

    A first pass measures the text of each partition, so that a second one can write all of them side by side in the file.
    ``stored`` must be read straight from files: both passes need the same rows in the same order. Parts of a file can be
    written on disks that all machines mount; on other storage (HDFS, object stores) one task writes the file.
    """
    write_single_csv(stored.limit(0), path, header=True)
    (target,) = stored.sparkSession.read.text(path).inputFiles()
    if urlsplit(target).scheme != "file":
        write_single_csv(stored, path, header=True)
        return
    file = unquote(urlsplit(target).path)
    lines = stored.select(F.to_csv(F.struct("*"), CSV_TEXT)).rdd  # keeps its partitions for both passes
    starts = [os.path.getsize(file)]
    for size in lines.mapPartitions(lambda part: [sum(len(line.encode()) + 1 for (line,) in part)]).collect():
        starts.append(starts[-1] + size)
    lines.mapPartitionsWithIndex(_write_part(file, starts)).count()
    # Spark's checksum beside the file is that of the header alone.
    checksum = os.path.join(os.path.dirname(file), f".{os.path.basename(file)}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
