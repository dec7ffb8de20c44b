"""Reports on the smoke feed, its plumes and the air quality under them."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.plans import exposure, smoke, smoke_extent
from hazeline.settings import DEFAULTS, Settings
from hazeline.sources.tables import Tables


def smoke_retention_decisions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the retention policy's decision for each smoke file."""
    runs = smoke.replay_archive(
        Tables(spark, data_dir, settings.sources).read("smoke_files"), settings
    )
    return runs.select(
        "file_id",
        "sector_id",
        "fetched_at",
        "action",
        "staleness_hours",
        "table_file_id",
        "table_rows",
    )


def smoke_plume_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each smoke file's plumes by density class and by satellite."""
    return smoke.plume_counts(
        Tables(spark, data_dir, settings.sources).read("smoke_files")
    )


def smoke_lull_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether empty smoke files fall in the satellites' nightly observation gap or indicate an outage."""
    return smoke.empty_file_report(
        Tables(spark, data_dir, settings.sources).read("smoke_files"), settings
    )


def smoke_daily_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the area covered by each smoke density class per sector and day."""
    inputs = Tables(spark, data_dir, settings.sources)
    return smoke_extent.daily_coverage(smoke.plumes(inputs.read("smoke_files")))


def smoke_plume_tracks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track plumes across consecutive snapshots as they drift, split and merge."""
    inputs = Tables(spark, data_dir, settings.sources)
    return smoke_extent.assign_tracks(smoke.plumes(inputs.read("smoke_files")))


def readings_under_smoke(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the stored readings taken under a smoke plume."""
    inputs = Tables(spark, data_dir, settings.sources)
    return exposure.get_readings_under_smoke(
        inputs.read("reading_history"), smoke.plumes(inputs.read("smoke_files"))
    )


def pm25_by_smoke_density(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize ground-level PM2.5 by smoke density class, alongside a smoke-free baseline."""
    inputs = Tables(spark, data_dir, settings.sources)
    return exposure.summarize_by_smoke_class(
        inputs.read("reading_history"), smoke.plumes(inputs.read("smoke_files"))
    )
