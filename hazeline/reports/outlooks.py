"""Reports on past smoke outlooks."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from hazeline.plans import outlooks
from hazeline.settings import DEFAULTS, Settings
from hazeline.sources.tables import Tables

DEFAULT_BACKFILL_CLOCK = datetime(2025, 11, 6, 3)
BACKFILL_DAYS = 9


def outlook_daily_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the outlooks on the map as of ``settings.clock`` and the same time on each of the previous eight days."""
    inputs = Tables(spark, data_dir, settings.sources)
    end_time = settings.clock or DEFAULT_BACKFILL_CLOCK
    as_of_times = [
        end_time - timedelta(days=days_ago) for days_ago in range(BACKFILL_DAYS)
    ]
    return outlooks.get_outlooks_as_of(inputs.read("outlook_forecasts"), as_of_times)


def outlook_air_quality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the observed air quality inside each outlook's area on its forecast day."""
    inputs = Tables(spark, data_dir, settings.sources)
    return outlooks.summarize_observed_air_quality(
        inputs.read("outlook_forecasts"), inputs.read("reading_history")
    )
