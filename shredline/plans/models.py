"""Learned models over loaded tables."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from ..sinks.store import write_table
from .payments import charges_with

CATEGORICAL = [
    "payment_method_details_card_brand",
    "payment_method_details_card_funding",
    "payment_method_details_card_country",
    "billing_details_country",
    "outcome_risk_level",
    "outcome_type",
    "currency",
]


def dispute_features(charges: DataFrame) -> DataFrame:
    """Model inputs per charge: amount on a log scale, risk score, flags and categories."""
    cols = [
        "id",
        F.col("disputed").cast("double").alias("label"),
        F.log1p(F.greatest(F.coalesce(F.col("amount"), F.lit(0)), F.lit(0)).cast("double")).alias("log_amount"),
        F.coalesce(F.col("outcome_risk_score"), F.lit(-1)).cast("double").alias("risk_score"),
        F.col("outcome_risk_score").isNull().cast("double").alias("no_risk_score"),
        F.coalesce(F.col("captured"), F.lit(False)).cast("double").alias("captured_f"),
        F.coalesce(F.col("refunded"), F.lit(False)).cast("double").alias("refunded_f"),
        F.col("billing_details_name").isNull().cast("double").alias("no_billing"),
    ]
    cols += [F.coalesce(F.col(c), F.lit("none")).alias(c) for c in CATEGORICAL]
    return charges.where(F.col("disputed").isNotNull()).select(*cols)


def held_out(df: DataFrame, share: float = 0.2) -> DataFrame:
    """Deterministic split by a hash of the id, so reruns score the same charges."""
    bucket = F.pmod(F.xxhash64("id"), F.lit(1000))
    return df.withColumn("split", F.when(bucket < int(share * 1000), "test").otherwise("train"))


def dispute_pipeline() -> Pipeline:
    idx = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep")
    enc = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL],
                        handleInvalid="keep")
    numeric = ["log_amount", "risk_score", "no_risk_score", "captured_f", "refunded_f", "no_billing"]
    vec = VectorAssembler(inputCols=numeric + [f"{c}_oh" for c in CATEGORICAL], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[idx, enc, vec, lr])


def dispute_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each charge is disputed, from a model trained on the other charges.

    Charges are split by a hash of their id: the model learns on the ``train`` share and
    every charge is scored, so the ``test`` rows measure it on charges it has not seen. The
    inputs are written once, as each step of the training reads them again.
    """
    features = write_table(dispute_features(charges_with(spark, folder)), f"{run_folder(spark, 'dispute-features')}/rows")
    data = held_out(spark.read.parquet(features))
    train = data.where(F.col("split") == "train")
    model = dispute_pipeline().fit(train)
    scored = model.transform(data)
    return scored.select(
        "id",
        F.col("label").cast("boolean").alias("disputed"),
        vector_to_array("probability")[1].alias("dispute_probability"),
        F.col("prediction").cast("boolean").alias("predicted_disputed"),
        "split",
    )
