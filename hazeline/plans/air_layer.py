"""Build the combined map layer with the latest reading of every monitor and sensor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions import sphere
from hazeline.operators.ordered import greatest_per_key
from hazeline.plans import sensors

FEEDS_WITH_OUTLIER_CODES = (sensors.FEED, "clarity", "airnow")
COLUMNS = [
    "feed",
    "unit_id",
    "latitude",
    "longitude",
    "utc_ts",
    "nowcast",
    "aqi",
    "status",
    "site_name",
]


def build_current_layer(
    monitor_readings: DataFrame,
    sensor_readings: DataFrame,
    outliers: DataFrame,
    names: DataFrame,
) -> DataFrame:
    """Return the latest reading per feed and unit, with display names and fault codes applied.

    The override tables are deduplicated by unit first, so duplicate keys cannot fan out the joins.
    """
    sensor_readings = sensor_readings.withColumns(
        {
            "feed": F.lit(sensors.FEED),
            "unit_id": F.col("unit_id").cast("string"),
            "site_name": F.lit(None),
        }
    )
    all_readings = monitor_readings.select(COLUMNS).union(
        sensor_readings.select(COLUMNS)
    )
    order_cols = ["utc_ts", "nowcast", "latitude", "longitude", "status", "site_name"]
    latest_readings = greatest_per_key(
        all_readings.filter(sphere.is_located() & F.isnotnull("unit_id")),
        ["feed", "unit_id"],
        *order_cols
    )
    fault_codes = (
        outliers.filter(F.col("unit_status") != 0)
        .groupBy("unit_id")
        .agg(F.max("unit_status").alias("code"))
    )
    display_names = names.groupBy("unit_id").agg(
        F.min("location_name").alias("display_name")
    )
    feed = F.col("feed")
    return (
        latest_readings.join(fault_codes, "unit_id", "left")
        .join(display_names, "unit_id", "left")
        .withColumns(
            {
                "status": F.coalesce(
                    F.when(feed.isin(*FEEDS_WITH_OUTLIER_CODES), F.col("code")),
                    "status",
                ),
                "site_name": F.when(
                    feed == sensors.FEED, F.col("display_name")
                ).otherwise(F.col("site_name")),
            }
        )
        .select(COLUMNS)
    )
