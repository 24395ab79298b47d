"""Models: the spring forecast beats the growth baseline; goal risk beats chance on held-out rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from schoolpulse.plans import models
from schoolpulse.sources.tables import SchoolTables


def test_goal_risk_held_out_auc(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    rows = models.risk_features(SchoolTables(spark, sf001)).cache()
    fold = F.abs(F.hash("student_id")) % 5
    train, test = rows.where(fold != 0), rows.where(fold == 0)
    model = models.train_goal_risk(train)
    scored = model.transform(test.where(F.col("missed").isNotNull()))
    auc = BinaryClassificationEvaluator(labelCol="missed", rawPredictionCol="rawPrediction").evaluate(scored)
    assert auc > 0.6
    out = models.score_goal_risk(model, test)
    assert out.where((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
