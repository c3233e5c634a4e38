"""Predicting whether a report ends in an arrest.

A Spark ML pipeline: patrol area, crime code, premises, hour of occurrence and the victim's
sex and descent are indexed and one-hot encoded, the victim's age is kept as a number with an
"unknown" flag, and a logistic regression is fitted on a random 80 % of the rows. The job
returns its held-out evaluation: rows used, area under the ROC curve, accuracy, and the
accuracy of always predicting the majority class, so the model's lift is visible.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import valid_hhmm
from blotter.plans.calendar import ARREST_STATUSES
from blotter.plans.records import latest_versions
from blotter.sources.tables import crime_reports

CATEGORICAL = ("AREA", "CRM_CD", "PREMIS_CD", "hour", "VICT_SEX", "VICT_DESCENT")


def arrest_features(crimes: DataFrame) -> DataFrame:
    known_age = F.col("VICT_AGE").isNotNull() & (F.col("VICT_AGE") > 0)
    return crimes.select(
        "DR_NO",
        F.coalesce(F.col("STATUS").isin(*ARREST_STATUSES), F.lit(False)).cast("double").alias("label"),
        F.col("AREA").cast("string").alias("AREA"),
        F.col("CRM_CD").cast("string").alias("CRM_CD"),
        F.coalesce(F.col("PREMIS_CD").cast("string"), F.lit("none")).alias("PREMIS_CD"),
        F.coalesce(
            F.when(valid_hhmm("TIME_OCC"), F.floor(F.col("TIME_OCC") / 100)).cast("string"), F.lit("none")
        ).alias("hour"),
        F.coalesce(F.col("VICT_SEX"), F.lit("none")).alias("VICT_SEX"),
        F.coalesce(F.col("VICT_DESCENT"), F.lit("none")).alias("VICT_DESCENT"),
        F.when(known_age, F.col("VICT_AGE")).otherwise(0).cast("double").alias("age"),
        F.when(known_age, 0.0).otherwise(1.0).alias("age_unknown"),
    )


def arrest_pipeline(max_iter: int = 30, reg: float = 0.01) -> Pipeline:
    # One multi-column indexer: every category list is gathered in a single pass.
    indexer = StringIndexer(
        inputCols=list(CATEGORICAL), outputCols=[f"{c}_i" for c in CATEGORICAL], handleInvalid="keep"
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + ["age", "age_unknown"], outputCol="features")
    lr = LogisticRegression(maxIter=max_iter, regParam=reg, elasticNetParam=0.0)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def evaluate_arrest_model(
    crimes: DataFrame, seed: int = 42, train_share: float = 0.8, save_to: str | None = None
) -> DataFrame:
    """Fit on ``train_share`` of the reports, evaluate on the rest; one row per metric.

    Only the latest version of a report counts, and a hash of its number decides the side it is on, so
    no report is both learned and tested. ``save_to`` names a new folder for the fitted model, which
    :func:`predict_arrests` reads.
    """
    data = arrest_features(latest_versions(crimes)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        draw = F.pmod(F.xxhash64(F.lit(seed), "DR_NO"), F.lit(10_000))
        train, test = data.filter(draw < int(train_share * 10_000)), data.filter(draw >= int(train_share * 10_000))
        model = arrest_pipeline().fit(train)
        if save_to:
            model.save(save_to)
        scored = model.transform(test)
        auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(scored)
        summary = scored.agg(
            F.count(F.lit(1)).alias("test_rows"),
            F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
            F.avg("label").alias("arrest_rate"),
        ).first()
        train_rows = train.count()
    finally:
        data.unpersist()
    spark = crimes.sparkSession
    rate = summary["arrest_rate"] or 0.0
    metrics = [
        ("train_rows", float(train_rows)),
        ("test_rows", float(summary["test_rows"])),
        ("auc", float(auc)),
        ("accuracy", float(summary["accuracy"] or 0.0)),
        ("majority_accuracy", float(max(rate, 1.0 - rate))),
    ]
    return spark.createDataFrame(metrics, "metric string, value double")


def predict_arrests(crimes: DataFrame, model_path: str) -> DataFrame:
    """The probability of an arrest for every report row, by a stored model."""
    scored = PipelineModel.load(model_path).transform(arrest_features(crimes))
    return scored.select("DR_NO", vector_to_array("probability")[1].alias("arrest_probability"))


def arrest_outcome_model(spark: SparkSession, base: str) -> DataFrame:
    return evaluate_arrest_model(crime_reports(spark, base))
