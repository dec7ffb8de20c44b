"""Audit the two manually maintained override lists used by history merges: fault codes and display names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.operators.joins import lookup
from hazeline.runtime import materialize


def audit_overrides(
    outliers: DataFrame, names: DataFrame, unit_ids: DataFrame
) -> DataFrame:
    """Return one row per list and unit ID that fails validation, with the first applicable ``finding``.

    - 'no_id': the entries have a null unit ID.
    - 'conflicting': the entries have different values, so merges reject the unit's readings.
    - 'near_miss': the ID is unknown, but ``likely_unit_id`` differs only in padding.
    - 'unknown_unit': the ID matches no known unit, even ignoring padding.

    Args:
        outliers: The list of fault codes, where both 0 and null mean no fault.
        names: The list of display names.
        unit_ids: The ``unit_id`` column of all units ever seen. May contain duplicates.
    """
    fault_codes = outliers.select(
        F.lit("unit_outliers"),
        "unit_id",
        F.nullif("unit_status", F.lit(0)).cast("string"),
    )
    override_counts = (
        fault_codes.union(
            names.select(F.lit("sensor_names"), "unit_id", "location_name")
        )
        .toDF("list_name", "unit_id", "value")
        .groupBy("list_name", "unit_id")
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct(F.struct("value")).alias("variants"),
        )
    )
    known_ids = materialize(unit_ids.dropna().distinct())
    unpadded_id_lookup = known_ids.groupBy(_unpadded_unit_id()).agg(
        F.min("unit_id").alias("likely_unit_id")
    )
    joined = override_counts.join(
        known_ids.withColumn("is_known", F.lit(True)), "unit_id", "left"
    ).select("*", _unpadded_unit_id())
    finding = (
        F.when(F.isnull("unit_id"), "no_id")
        .when(F.col("variants") > 1, "conflicting")
        .when(F.isnull("likely_unit_id"), "unknown_unit")
        .when(F.isnull("is_known"), "near_miss")
    )
    likely_unit_id = F.when(finding == "near_miss", F.col("likely_unit_id"))
    return (
        lookup(joined, unpadded_id_lookup, ["unpadded"])
        .select(
            "list_name",
            "unit_id",
            finding.alias("finding"),
            "entries",
            "variants",
            likely_unit_id.alias("likely_unit_id"),
        )
        .filter(F.isnotnull("finding"))
    )


def _unpadded_unit_id() -> Column:
    return F.ltrim(F.trim("unit_id"), F.lit("0")).alias("unpadded")
