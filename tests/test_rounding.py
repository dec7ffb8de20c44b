"""Tests that the optimized coordinate rounding matches Spark's built-in round."""

from pyspark.sql import functions as F

from hazeline.functions.values import round_half_up


def test_round_half_up_matches_spark_for_ties_near_ties_and_extremes(spark):
    edge_cases_sql = ", ".join(
        f"double('{text}')"
        for text in ("NaN", "inf", "-0.0", "-1e-9", "1e308", "123456789.000005")
    )
    samples_sql = "(id - 50000) / 1e6, -120 - id / 1e6, (40000000 + id) / 1e6, sin(id) * 1e6, NULL"
    df = spark.range(100_000).selectExpr(f"explode(array({samples_sql})) AS x")
    df = df.union(spark.sql(f"SELECT explode(array({edge_cases_sql}))"))
    assert df.filter(
        ~round_half_up("x", 5).cast("string").eqNullSafe(F.round("x", 5).cast("string"))
    ).isEmpty()
