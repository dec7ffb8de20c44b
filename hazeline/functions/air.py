"""Column expressions for the Air Quality Index (AQI) and reading freshness."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.functions.values import column, reused

# US EPA 2024 PM2.5 breakpoints: min and max concentration (micrograms per cubic metre), min and max AQI, category.
AQI_BANDS = (
    (0.0, 9.0, 0, 50, "good"),
    (9.1, 35.4, 51, 100, "moderate"),
    (35.5, 55.4, 101, 150, "sensitive"),
    (55.5, 125.4, 151, 200, "unhealthy"),
    (125.5, 225.4, 201, 300, "very_unhealthy"),
    (225.5, 325.4, 301, 500, "hazardous"),
)
MODERATE_PM25 = 35.4
MODERATE_AQI = 100
SENSITIVE_AQI = 150

# Freshness status codes, and the maximum latency in minutes for fresh and late readings.
FRESH, LATE, STALE = 0, 1, 2
FRESH_MINUTES, LATE_MINUTES = 160, 250


@reused
def aqi(pm25: Column | str) -> Column:
    """Compute the AQI of a PM2.5 concentration, interpolated within its band and rounded half to even.

    The concentration is not truncated first, and the last band is extrapolated with no upper bound.
    """
    pm25 = column(pm25)
    *bounded_bands, (_, last_band_aqi) = [
        (
            pm_high,
            (pm25 - pm_low) * ((aqi_high - aqi_low) / (pm_high - pm_low)) + aqi_low,
        )
        for pm_low, pm_high, aqi_low, aqi_high, _ in AQI_BANDS
    ]
    index = F.when(pm25 <= 0, 0.0)
    for pm_high, band_aqi in bounded_bands:
        index = index.when(pm25 <= pm_high, band_aqi)
    return F.rint(index.otherwise(last_band_aqi)).try_cast("bigint")


@reused
def aqi_category(index: Column | str) -> Column:
    """Return the category name for an AQI value."""
    index = column(index)
    category = F.when(index.isNull(), None)
    for *_, aqi_high, name in AQI_BANDS[:-1]:
        category = category.when(index <= aqi_high, name)
    return category.otherwise(AQI_BANDS[-1][-1])


@reused
def latency_status(minutes: Column | str) -> Column:
    """Classify a reading as fresh, late or stale by its latency in minutes."""
    minutes = column(minutes)
    return (
        F.when(minutes <= FRESH_MINUTES, FRESH)
        .when(minutes <= LATE_MINUTES, LATE)
        .when(minutes.isNotNull(), STALE)
    )


def is_trusted(status: Column | str = "status") -> Column:
    """Return true unless the status is null or an outlier code."""
    return column(status).between(FRESH, STALE)
