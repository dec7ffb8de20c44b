"""Reports on the raw archive of low-cost sensor readings."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.plans import sensors, sketches
from hazeline.settings import DEFAULTS, Settings
from hazeline.sources.tables import Tables


def _read_sensor_readings(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return Tables(spark, data_dir, settings.sources).read("sensor_readings")


def sensor_final_readings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate the sensor archive, keeping the latest record per sensor and reading time."""
    return sensors.deduplicate_readings(
        _read_sensor_readings(spark, data_dir, settings)
    )


def sensor_flatlines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect sensors stuck on one value for six hours or more."""
    return sensors.detect_flatlines(_read_sensor_readings(spark, data_dir, settings))


def sensor_relocations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect sensor relocations, so that a moved sensor's history isn't attributed to a single location."""
    return sensors.detect_relocations(_read_sensor_readings(spark, data_dir, settings))


def pm25_quantiles_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute approximate daily quantiles of sensor PM2.5 per one-degree grid cell."""
    return sketches.pm25_quantiles(_read_sensor_readings(spark, data_dir, settings))


def chatty_sensors_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the heavy-hitter sensors that flood the feed in each hour."""
    return sketches.find_heavy_hitter_sensors(
        _read_sensor_readings(spark, data_dir, settings)
    )
