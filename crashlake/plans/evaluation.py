"""Evaluation jobs over a rule-based scoring of the joined facts.

The rule (severity 4 when at least a mile of road is affected, 3 from 0.3 miles, else 2)
is a fixed, transparent classifier: it exercises every metric, including a class that is
never predicted, with results that can be stated exactly. The same metric operators score
the trained models in ``plans.models``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.functions import argmax
from crashlake.operators import evaluation as ev
from crashlake.plans.base import FACT_CTES, facts, joined_facts, with_ctes


def distance_rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """accident_id, actual severity and the distance-rule prediction of every joined fact."""
    j = joined_facts(spark, data_dir)
    pred = F.when(F.col("distance") >= 1.0, 4).when(F.col("distance") >= 0.3, 3).otherwise(2)
    return j.select("accident_id", F.col("severity").alias("actual"), pred.cast("int").alias("prediction"))


def severity_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """4 x 4 counts of actual (rows) against predicted severity (columns), zeros included."""
    return ev.confusion_matrix(distance_rule_scores(spark, data_dir))


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows scored, rows predicted correctly and their share."""
    return ev.accuracy(distance_rule_scores(spark, data_dir))


def balanced_prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per-class recall over the severities that occur."""
    return ev.balanced_accuracy(distance_rule_scores(spark, data_dir))


def severity_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class, with accuracy, macro and weighted rows."""
    return ev.classification_report(distance_rule_scores(spark, data_dir))


def imbalanced_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class report with specificity, geometric mean and index of balanced accuracy."""
    return ev.imbalanced_report(distance_rule_scores(spark, data_dir))


def prediction_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-entropy when the predicted class gets 0.7 and every other class 0.1."""
    s = distance_rule_scores(spark, data_dir)
    p = F.when(F.col("actual") == F.col("prediction"), F.lit(0.7)).otherwise(F.lit(0.1))
    return ev.log_loss(s, p)


def argmax_probability_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class of a per-fact score vector: first position of its largest value.

    The vector is built from four measurements rounded to one decimal (distance,
    visibility / 10, humidity / 100, precipitation).
    """
    f = facts(spark, data_dir)
    vec = F.array(
        F.round("distance", 1), F.round(F.col("visibility") / 10, 1),
        F.round(F.col("humidity") / 100, 1), F.round("precipitation", 1),
    )
    return f.select("accident_id", argmax(vec).alias("class_index")).withColumn(
        "prediction", (F.col("class_index") + 1).cast("int")
    )


# ------------------------------------------------------------------------------ cross-check SQL

_SCORES_CTE = FACT_CTES + """,
scores AS (
  SELECT accident_id, severity AS actual,
         CASE WHEN distance >= 1.0 THEN 4 WHEN distance >= 0.3 THEN 3 ELSE 2 END AS prediction
  FROM joined
),
pairs AS (SELECT actual, prediction, count(*) AS n FROM scores GROUP BY 1, 2),
classes AS (SELECT actual AS label FROM pairs UNION SELECT prediction FROM pairs),
per_class AS (
  SELECT c.label,
    coalesce((SELECT sum(n) FROM pairs WHERE actual = c.label AND prediction = c.label), 0) AS tp,
    coalesce((SELECT sum(n) FROM pairs WHERE prediction = c.label), 0) AS predicted,
    coalesce((SELECT sum(n) FROM pairs WHERE actual = c.label), 0) AS support,
    (SELECT sum(n) FROM pairs) AS total
  FROM classes c
),
measures AS (
  SELECT *,
    CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
    CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall,
    CASE WHEN total - support = 0 THEN 0.0 ELSE (total - support - predicted + tp) / (total - support) END AS specificity
  FROM per_class
),
measures2 AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
         sqrt(recall * specificity) AS geo
  FROM measures
),
measures3 AS (SELECT *, (1 + 0.1 * (recall - specificity)) * geo * geo AS iba FROM measures2)"""

SEVERITY_CONFUSION_MATRIX_SQL = with_ctes(
    _SCORES_CTE,
    """
SELECT l.actual,
  CAST(coalesce(sum(n) FILTER (WHERE prediction = 1), 0) AS BIGINT) AS predicted_1,
  CAST(coalesce(sum(n) FILTER (WHERE prediction = 2), 0) AS BIGINT) AS predicted_2,
  CAST(coalesce(sum(n) FILTER (WHERE prediction = 3), 0) AS BIGINT) AS predicted_3,
  CAST(coalesce(sum(n) FILTER (WHERE prediction = 4), 0) AS BIGINT) AS predicted_4
FROM (VALUES (1), (2), (3), (4)) l(actual) LEFT JOIN pairs p ON p.actual = l.actual
GROUP BY l.actual""",
)

PREDICTION_ACCURACY_SQL = with_ctes(
    _SCORES_CTE,
    """
SELECT count(*) AS row_count, count(*) FILTER (WHERE actual = prediction) AS correct,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE actual = prediction) / count(*) END AS accuracy
FROM scores""",
)

BALANCED_PREDICTION_ACCURACY_SQL = with_ctes(
    _SCORES_CTE,
    "SELECT CAST(count(*) AS INTEGER) AS classes, avg(recall) AS balanced_accuracy FROM measures3 WHERE support > 0",
)

SEVERITY_CLASSIFICATION_REPORT_SQL = with_ctes(
    _SCORES_CTE,
    """
SELECT CAST(label AS VARCHAR) AS label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM measures3
UNION ALL SELECT 'accuracy', NULL, NULL, sum(tp) / first(total), CAST(first(total) AS BIGINT) FROM measures3
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), CAST(first(total) AS BIGINT) FROM measures3
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), CAST(first(total) AS BIGINT) FROM measures3""",
)

IMBALANCED_CLASSIFICATION_REPORT_SQL = with_ctes(
    _SCORES_CTE,
    """
SELECT CAST(label AS VARCHAR) AS label, precision, recall, specificity, f1, geo, iba, CAST(support AS BIGINT) AS support
FROM measures3
UNION ALL SELECT 'avg / total', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
  sum(specificity * support) / sum(support), sum(f1 * support) / sum(support), sum(geo * support) / sum(support),
  sum(iba * support) / sum(support), CAST(sum(support) AS BIGINT) FROM measures3""",
)

PREDICTION_LOG_LOSS_SQL = with_ctes(
    _SCORES_CTE,
    """
SELECT count(*) AS row_count,
       avg(-ln(greatest(CASE WHEN actual = prediction THEN 0.7 ELSE 0.1 END, 1e-7))) AS log_loss
FROM scores""",
)

ARGMAX_PROBABILITY_CLASS_SQL = with_ctes(
    FACT_CTES,
    """
SELECT accident_id, CAST(list_position(v, list_max(v)) - 1 AS INTEGER) AS class_index,
       CAST(list_position(v, list_max(v)) AS INTEGER) AS prediction
FROM (SELECT accident_id, [round(distance, 1), round(visibility / 10, 1), round(humidity / 100, 1),
                           round(precipitation, 1)] AS v FROM facts)""",
)
