"""Air-quality alerts with hysteresis: an alert opens above AQI 150 and closes only at 100 or less, to avoid flapping.

Whether an alert is open depends only on the last reading outside that band, so window functions can
replace a state machine. A sensor that floods the feed is reduced to one row per snapshot
before any shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions import air
from hazeline.operators.ordered import greatest_per_key
from hazeline.plans import sensors

OPEN_ABOVE = air.SENSITIVE_AQI
CLOSE_AT = air.MODERATE_AQI

COLUMNS = ["sensor_index", "opened_ts", "closed_ts", "readings", "peak_aqi"]


def filter_usable_readings(readings: DataFrame) -> DataFrame:
    """Keep the sensor readings that can open or close an alert."""
    usable_readings = sensors.filter_valid_keys(readings).filter(
        F.isnotnull("epa_nowcast") & (F.col("utc_ts") <= F.col("fetched_at"))
    )
    return usable_readings.select("sensor_index", "fetched_at", "utc_ts", "epa_nowcast")


def apply_snapshots(
    readings: DataFrame, previous_states: DataFrame | None = None
) -> DataFrame:
    """Apply new snapshots from :func:`filter_usable_readings` to the previous states from :func:`extract_states`.

    Returns:
        One row per sensor and alert that was open at any point, plus one row per sensor, with a null
        ``opened_ts``, for its time outside alerts.
    """
    updates = greatest_per_key(
        readings, ["sensor_index", "fetched_at"], "utc_ts", "epa_nowcast"
    ).select(
        "sensor_index",
        "fetched_at",
        F.col("utc_ts").alias("last_ts"),
        F.lit(None).cast("timestamp_ntz").alias("opened_ts"),
        F.lit(1).alias("readings"),
        air.aqi("epa_nowcast").alias("peak_aqi"),
    )
    if previous_states is not None:
        updates = updates.unionByName(previous_states, allowMissingColumns=True)

    # A state row has a null fetched_at, so it sorts first and acts as one reading at its alert's peak AQI.
    sensor_window = Window.partitionBy("sensor_index").orderBy("fetched_at")
    running_window = sensor_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    previous_max_ts = F.max("last_ts").over(
        sensor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    open_signal = F.when(F.col("peak_aqi") > OPEN_ABOVE, True).when(
        F.col("peak_aqi") <= CLOSE_AT, False
    )
    is_open = F.col("is_open")
    was_open = F.col("was_open")
    opened_ts = F.when(is_open & ~was_open, F.coalesce("opened_ts", "last_ts"))
    return (
        updates.withColumn(
            "is_news", F.coalesce(F.col("last_ts") > previous_max_ts, F.lit(True))
        )
        .filter("is_news")
        .withColumn(
            "is_open",
            F.coalesce(
                F.last(open_signal, ignorenulls=True).over(running_window), F.lit(False)
            ),
        )
        .withColumn("was_open", F.lag("is_open", default=False).over(sensor_window))
        .withColumn("is_last", F.lead("last_ts").over(sensor_window).isNull())
        .withColumn(
            "opened_ts",
            F.when(is_open | was_open, F.max(opened_ts).over(running_window)),
        )
        .groupBy("sensor_index", "opened_ts")
        .agg(
            F.max(F.when(was_open & ~is_open, F.col("last_ts"))).alias("closed_ts"),
            F.sum(F.when(is_open, F.col("readings"))).alias("readings"),
            F.max(F.when(is_open, F.col("peak_aqi"))).alias("peak_aqi"),
            F.max(F.when(F.col("is_last"), F.col("last_ts"))).alias("last_ts"),
            F.bool_or(F.isnull("fetched_at")).alias("carried_over"),
        )
    )


def extract_events(alert_updates: DataFrame) -> DataFrame:
    """Extract open and close events from :func:`apply_snapshots` output. Close events carry the final metrics."""
    opened = alert_updates.filter(F.isnotnull("opened_ts") & ~F.col("carried_over"))
    closed = alert_updates.filter(F.isnotnull("closed_ts"))
    return closed.select(F.lit("closed").alias("event"), *COLUMNS).unionByName(
        opened.select(F.lit("opened").alias("event"), "sensor_index", "opened_ts"),
        allowMissingColumns=True,
    )


def extract_states(alert_updates: DataFrame) -> DataFrame:
    """Extract each sensor's latest reading time and open alert, if any, from :func:`apply_snapshots` output."""
    alert_cols = ("opened_ts", "readings", "peak_aqi")
    open_alert_cols = [
        F.when(F.isnull("closed_ts"), F.col(name)).alias(name) for name in alert_cols
    ]
    return alert_updates.filter(F.isnotnull("last_ts")).select(
        "sensor_index", "last_ts", *open_alert_cols
    )


def build_alerts(all_events: DataFrame, latest_states: DataFrame) -> DataFrame:
    """Return one row per alert; ``closed_ts`` is null while the alert is open."""
    closed_alerts = all_events.filter(F.col("event") == "closed")
    open_alerts = latest_states.filter(F.isnotnull("opened_ts"))
    return closed_alerts.unionByName(open_alerts, allowMissingColumns=True).select(
        COLUMNS
    )
