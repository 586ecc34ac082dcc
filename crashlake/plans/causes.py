"""Jobs that look for causes of accidents and of their severity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.operators.nearby import link_to_earlier
from crashlake.operators.rules import frequent_conditions
from crashlake.operators.significance import chi_square_tests, variance_tests
from crashlake.plans.base import FACT_CTES, facts, with_ctes
from crashlake.plans.features import MODEL_TABLE_CTES, build_severity_features
from crashlake.schema import CATEGORICAL_FEATURES, FLAG_COLUMNS, NUMERIC_FEATURES

LEVEL_FEATURES = [*FLAG_COLUMNS, "civil_twilight", "highway", "weather_category", *CATEGORICAL_FEATURES]
RULE_CONDITIONS = [x for x in LEVEL_FEATURES if x != "wind_direction"]


def link_secondary_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents that happened within a mile of an earlier one which still held up traffic."""
    return link_to_earlier(facts(spark, data_dir))


def severity_rules(features: DataFrame) -> DataFrame:
    """Combinations of up to three conditions, with how much more likely they make an accident of severity 4."""
    met = F.filter(
        F.array(*(F.concat(F.lit(f"{x}="), F.col(x).cast("string")) for x in RULE_CONDITIONS)), lambda x: x.isNotNull()
    )
    facts = features.select(met.alias("conditions"), F.coalesce(F.col("severity") == 4, F.lit(False)).alias("severe"))
    share = facts.agg(F.avg(F.col("severe").cast("int"))).first()[0]
    confidence = F.col("hits") / F.col("facts")
    return frequent_conditions(facts, "conditions", "severe").select(
        *(F.get("rule", F.lit(i)).alias(f"condition_{i + 1}") for i in range(3)), "facts", F.col("hits").alias("severe"),
        confidence.alias("confidence"), (confidence / F.lit(share) if share else F.lit(None).cast("double")).alias("lift"),
    )


def mine_severity_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which conditions, alone or together, make the most severe accidents more likely."""
    return severity_rules(build_severity_features(spark, data_dir))


def feature_significance_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model feature's relation to severity: test statistic, degrees of freedom and p-value."""
    table = build_severity_features(spark, data_dir)
    numbers = [x for x in NUMERIC_FEATURES if x not in LEVEL_FEATURES]
    return chi_square_tests(table, LEVEL_FEATURES, "severity").unionByName(variance_tests(table, numbers, "severity"))


# ------------------------------------------------------------------------------ cross-check SQL

SECONDARY_ACCIDENTS_SQL = with_ctes(
    FACT_CTES + """,
pairs AS (
  SELECT b.accident_id, a.accident_id AS primary_id, a.start_time AS earlier,
    CAST(epoch_us(b.start_time) - epoch_us(a.start_time) AS DOUBLE) / 1e6 AS seconds_after,
    2 * 3958.8 * asin(least(1.0, sqrt(
      pow(sin(radians(b.start_lat - a.start_lat) / 2), 2)
      + cos(radians(a.start_lat)) * cos(radians(b.start_lat)) * pow(sin(radians(b.start_lng - a.start_lng) / 2), 2)))) AS miles
  FROM facts a JOIN facts b ON a.start_time < b.start_time AND b.start_time <= a.end_time
)""",
    """
SELECT accident_id, primary_id, seconds_after, miles FROM pairs WHERE miles <= 1
QUALIFY row_number() OVER (PARTITION BY accident_id ORDER BY earlier DESC, primary_id) = 1""",
)

SEVERITY_RULES_SQL = with_ctes(
    MODEL_TABLE_CTES + f""",
met AS (
  SELECT severity = 4 AS severe,
    list_sort(list_filter([{', '.join(f"'{x}=' || CAST({x} AS VARCHAR)" for x in RULE_CONDITIONS)}], lambda x: x IS NOT NULL)) AS c
  FROM model_table
),
places AS (SELECT unnest(range(1, 14)) AS i),
rules AS (
  SELECT c[i] AS condition_1, NULL AS condition_2, NULL AS condition_3, severe FROM met, places WHERE i <= len(c)
  UNION ALL
  SELECT c[a.i], c[b.i], NULL, severe FROM met, places a, places b WHERE a.i < b.i AND b.i <= len(c)
  UNION ALL
  SELECT c[a.i], c[b.i], c[d.i], severe FROM met, places a, places b, places d WHERE a.i < b.i AND b.i < d.i AND d.i <= len(c)
)""",
    """
SELECT condition_1, condition_2, condition_3, count(*) AS facts, count(*) FILTER (WHERE severe) AS severe,
  count(*) FILTER (WHERE severe) / count(*) AS confidence,
  count(*) FILTER (WHERE severe) / count(*) / (SELECT nullif(avg(CAST(severe AS INTEGER)), 0) FROM met) AS lift
FROM rules GROUP BY 1, 2, 3 HAVING 100 * count(*) >= (SELECT count(*) FROM met)""",
)
