"""Reports on feed health and on the exclusion and override lists applied to the feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.plans import exclusions, feed_health, monitors, overrides, sensors
from hazeline.settings import DEFAULTS, Settings
from hazeline.sources.tables import Tables


def feed_property_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize each GeoJSON feed's properties per day to detect schema drift: added, removed or newly null keys."""
    inputs = Tables(spark, data_dir, settings.sources)
    return feed_health.summarize_property_drift(
        {name: inputs.read(name) for name in feed_health.FETCH_MINUTES}
    )


def feed_delivery_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find periods, per feed and sector, in which missing or malformed files left the table stale."""
    inputs = Tables(spark, data_dir, settings.sources)
    return feed_health.find_delivery_gaps(
        {name: inputs.read(name) for name in feed_health.FETCH_MINUTES}
    )


def feed_latency_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the hourly latency of each reading feed."""
    inputs = Tables(spark, data_dir, settings.sources)
    return feed_health.latency_report(
        monitors.readings(inputs.read("monitor_files")),
        sensors.readings(inputs.read("sensor_readings")),
    )


def monitor_roster_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find monitors added to or removed from a feed between consecutive snapshots."""
    inputs = Tables(spark, data_dir, settings.sources)
    return monitors.get_monitor_list_changes(inputs.read("monitor_files"))


def exclusion_list_periods(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the periods during which each unit was on an exclusion list."""
    inputs = Tables(spark, data_dir, settings.sources)
    return exclusions.build_exclusion_periods(
        exclusions.parse(inputs.read("exclusion_files"))
    )


def override_list_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find fault code and display name overrides that conflict or match no unit in the feeds or history."""
    inputs = Tables(spark, data_dir, settings.sources)
    unit_ids = (
        inputs.read("reading_history")
        .select("unit_id")
        .union(
            inputs.read("sensor_readings").select(F.col("sensor_index").cast("string"))
        )
        .union(
            monitors.parse_monitor_lists(inputs.read("monitor_files")).select(
                F.explode("members")
            )
        )
    )
    return overrides.audit_overrides(
        inputs.read("unit_outliers"), inputs.read("sensor_names"), unit_ids
    )
