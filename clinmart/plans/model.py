"""Thirty-day readmission risk: a logistic regression trained with Spark MLlib.

Features are per patient (age, gender, the fact's all-time means, encounter
and lifestyle means and the number of discharges); the
label is 1 when any discharge of the patient was followed by a readmission
within 30 days. Patients whose id is divisible by 5 are held out for
evaluation; patients without outcomes are scored but never trained on.
Missing and NaN features are imputed with training means, then scaled.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinmart.session import new_work_dir

# Fact measures used as features; each is the patient's all-time mean.
FACT_FEATURES = (
    "heart_rate",
    "blood_pressure_sys",
    "blood_pressure_dia",
    "oxygen_level",
    "cholesterol",
    "glucose_level",
    "bmi",
    "severity_score",
    "risk_probability",
    "treatment_cost",
    "recovery_days",
    "risk_score",
    "sodium",
    "calcium",
    "platelets",
)
HOLDOUT_MODULUS = 5


def patient_features(fact: DataFrame, dim_patient: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per patient of the dimension: features, label (NULL without outcomes), holdout flag."""
    per_patient = fact.groupBy("patient_id").agg(*[F.max(c).alias(c) for c in FACT_FEATURES])
    labels = outcomes.groupBy("patient_id").agg(F.max((F.col("readmitted_30d") == 1).cast("double")).alias("label"))
    base = dim_patient.select(
        "patient_id",
        F.col("age").cast("double").alias("age"),
        (F.col("gender") == "Male").cast("double").alias("is_male"),
        (F.col("gender") == "Female").cast("double").alias("is_female"),
    )
    out = base
    for part in (per_patient, labels):
        out = out.join(part, "patient_id", "left")
    features = _feature_columns()
    cleaned = out.withColumns({c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in features})
    return cleaned.withColumn("in_holdout", (F.col("patient_id") % HOLDOUT_MODULUS) == 0)


def _feature_columns() -> list[str]:
    return [
        "age",
        "is_male",
        "is_female",
        *FACT_FEATURES,
    ]


def train(features: DataFrame) -> PipelineModel:
    """Fit imputation, scaling and logistic regression on labelled, non-held-out patients."""
    cols = _feature_columns()
    imputed = [f"{c}_imp" for c in cols]
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=cols, outputCols=imputed, strategy="mean"),
            VectorAssembler(inputCols=imputed, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
        ]
    )
    training = features.filter(F.col("label").isNotNull() & ~F.col("in_holdout"))
    return pipeline.fit(training)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Readmission probability for every patient."""
    scored = model.transform(features)
    return scored.select(
        "patient_id", vector_to_array("probability")[1].alias("probability"), "in_holdout"
    )


def holdout_auc(model: PipelineModel, features: DataFrame) -> float:
    """Area under the ROC curve on labelled held-out patients."""
    held = model.transform(features.filter(F.col("label").isNotNull() & F.col("in_holdout")))
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(held)


def readmission_risk_model(fact: DataFrame, dim_patient: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Train on non-held-out labelled patients and score every patient."""
    spark = fact.sparkSession
    # Every stage of the fit and the scoring read the features: stored once, they are computed once.
    path = new_work_dir(spark, "readmission_features")
    patient_features(fact, dim_patient, outcomes).write.parquet(path)
    features = spark.read.parquet(path)
    return score(train(features), features)
