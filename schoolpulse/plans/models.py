"""Early-warning models trained with Spark ML on the season results.

* Spring forecast: a linear model of the spring scale score from the best fall
  attempt (score, percentile, grade, typical growth norms, subject). Teachers
  get a predicted spring score in the fall, when there is still time to act.
* Goal risk: a logistic model of missing the fall-to-spring tiered goal from
  fall and winter results, so schools can target help after winter testing.

Training runs as distributed aggregations over the feature rows; nothing is
collected to the driver but the fitted coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolpulse.config import DEFAULT_YEAR, SchoolYearConfig
from schoolpulse.operators.components import cut_lineage
from schoolpulse.operators.ranking import best_per_group
from schoolpulse.plans.growth import season_growth_with_fall_attempt, best_dashboard
from schoolpulse.sources.tables import SchoolTables

FORECAST_NUMERIC = ("fall_rit", "fall_percentile", "fall_grade_level_id", "fall_fw_growth", "fall_fs_growth")


def forecast_features(t: SchoolTables, cfg: SchoolYearConfig = DEFAULT_YEAR) -> DataFrame:
    """One row per student and subject with a fall score: features and the spring score."""
    pairs = season_growth_with_fall_attempt(t, cfg).where(F.col("fall_rit").isNotNull())
    return pairs.select(
        "student_id", "subject", "spring_rit",
        *[F.col(c).cast("double").alias(c) for c in FORECAST_NUMERIC],
    )


def _design(numeric, categorical) -> list:
    imputer = Imputer(inputCols=list(numeric), outputCols=[f"{c}_f" for c in numeric], strategy="median")
    indexer = StringIndexer(inputCols=list(categorical), outputCols=[f"{c}_i" for c in categorical],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in categorical], outputCols=[f"{c}_v" for c in categorical],
                            handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[f"{c}_f" for c in numeric] + [f"{c}_v" for c in categorical], outputCol="features"
    )
    return [imputer, indexer, encoder, assembler]


def build_spring_rit_forecast(t: SchoolTables, cfg: SchoolYearConfig = DEFAULT_YEAR) -> DataFrame:
    """Predicted spring scale score for every student and subject with a fall score."""
    rows = cut_lineage(forecast_features(t, cfg).withColumn("subject_key", F.coalesce("subject", F.lit("?"))), "features")
    numeric = list(FORECAST_NUMERIC)
    stages = _design(numeric, ["subject_key"])
    model = Pipeline(stages=stages + [
        LinearRegression(featuresCol="features", labelCol="label", predictionCol="prediction",
                         regParam=0.0, loss="huber", maxIter=50),
    ])
    train = rows.where(F.col("spring_rit").isNotNull()).withColumn("label", F.col("spring_rit").cast("double"))
    fitted = model.fit(train)
    return fitted.transform(rows).select(
        "student_id", "subject", F.col("prediction").cast("double").alias("predicted_spring_rit")
    )


RISK_NUMERIC = (
    "fall_rit", "fall_percentile", "winter_rit", "winter_percentile", "fw_tiered_goal", "fs_tiered_goal",
    "winter_gap", "spring_gap_needed",
)


def risk_features(t: SchoolTables, cfg: SchoolYearConfig = DEFAULT_YEAR) -> DataFrame:
    """One row per roster student and subject with fall and winter results.

    ``missed`` is 1 when the spring score fell short of the tiered goal, 0 when
    it met it, null when there is no spring score or no tiered goal.
    """
    d = best_dashboard(t, cfg).where(
        F.col("Subject").isNotNull() & F.col("Fall RIT Score").isNotNull() & F.col("Winter RIT Score").isNotNull()
    )
    rows = d.select(
        F.col("Student ID").alias("student_id"), F.col("Subject").alias("subject"),
        F.coalesce(F.col("Grade"), F.lit("?")).alias("grade"),
        F.col("Fall RIT Score").cast("double").alias("fall_rit"),
        F.col("Fall Percentile").cast("double").alias("fall_percentile"),
        F.col("Winter RIT Score").cast("double").alias("winter_rit"),
        F.col("Winter Percentile").cast("double").alias("winter_percentile"),
        F.col("FW Tiered Goal").cast("double").alias("fw_tiered_goal"),
        F.col("FS Tiered Goal").cast("double").alias("fs_tiered_goal"),
        (F.col("Winter RIT Score") - F.col("FW Tiered Goal")).cast("double").alias("winter_gap"),
        (F.col("FS Tiered Goal") - F.col("Winter RIT Score")).cast("double").alias("spring_gap_needed"),
        F.when(F.col("Spring RIT Score").isNull() | F.col("FS Tiered Goal").isNull(), F.lit(None))
        .when(F.col("Spring RIT Score") >= F.col("FS Tiered Goal"), F.lit(0.0))
        .otherwise(F.lit(1.0)).alias("missed"),
    )
    return best_per_group(rows, ["student_id", "subject"], [])


def train_goal_risk(rows: DataFrame):
    """Fit the goal-risk pipeline on rows with a known outcome."""
    stages = _design(RISK_NUMERIC, ["subject", "grade"])
    model = Pipeline(stages=stages + [
        LogisticRegression(featuresCol="features", labelCol="missed", regParam=0.01, maxIter=100),
    ])
    return model.fit(rows.where(F.col("missed").isNotNull()))


def score_goal_risk(model, rows: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Probability of missing the tiered goal for each row, and the at-risk flag."""
    scored = model.transform(rows)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "student_id", "subject", p.alias("risk"), (p >= threshold).alias("at_risk"),
        F.col("missed").isNotNull().alias("outcome_known"),
    )


def build_goal_risk_classifier(t: SchoolTables, cfg: SchoolYearConfig = DEFAULT_YEAR) -> DataFrame:
    """Risk of missing the fall-to-spring tiered goal per roster student and subject."""
    rows = cut_lineage(risk_features(t, cfg), "features")
    return score_goal_risk(train_goal_risk(rows), rows)
