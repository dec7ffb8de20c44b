"""Air quality reports by unit and location, built from the reading history."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.plans import neighbours, units
from hazeline.settings import DEFAULTS, Settings
from hazeline.sources.tables import Tables


def _read_history(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return Tables(spark, data_dir, settings.sources).read("reading_history")


def pm25_to_aqi(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the Air Quality Index and category for each stored NowCast value."""
    return units.aqi_table(_read_history(spark, data_dir, settings))


def unit_daily_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize air quality per unit and local calendar day."""
    return units.daily_summary(_read_history(spark, data_dir, settings))


def unit_rolling_day_mean(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the trailing 24-hour mean for each hourly reading."""
    return units.rolling_day_mean(_read_history(spark, data_dir, settings))


def nowcast_recompute(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recompute the NowCast from hourly readings to validate the values supplied by the feeds."""
    return units.recompute_nowcast(_read_history(spark, data_dir, settings))


def unit_outages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find reporting gaps long enough to mark a unit as stale."""
    return units.find_outages(_read_history(spark, data_dir, settings))


def unhealthy_air_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each unit's episodes of unhealthy air lasting three or more consecutive hours."""
    return units.find_unhealthy_episodes(_read_history(spark, data_dir, settings))


def aqi_category_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count readings and units by source, day and AQI category, with subtotals."""
    return units.category_rollup(_read_history(spark, data_dir, settings))


def worst_units_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ten units with the highest NowCast per source and day."""
    return units.get_worst_units_per_day(_read_history(spark, data_dir, settings))


def nearest_permanent_monitor(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the nearest permanent monitor to each sensor and mobile monitor."""
    return neighbours.find_nearest_monitor(
        units.get_latest_positions(_read_history(spark, data_dir, settings))
    )


def collocated_agreement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure agreement between sensors and collocated permanent monitors."""
    return neighbours.collocated_agreement(_read_history(spark, data_dir, settings))


def neighbour_outlier_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how often each unit deviates sharply from its neighbours, as input to an outlier list."""
    return neighbours.check_spatial_outliers(_read_history(spark, data_dir, settings))


def pm25_surface(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Interpolate an hourly PM2.5 grid from all units."""
    return neighbours.interpolate_pm25_grid(_read_history(spark, data_dir, settings))
