"""Match readings to the smoke plumes that cover them, and attribute the smoke to source fires."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions import air, sphere, times
from hazeline.functions.text import DENSITY_CLASSES
from hazeline.operators.joins import lookup, salted_join
from hazeline.operators.ordered import exact_percentiles, histogram
from hazeline.operators.spatial import points_in_polygons
from hazeline.plans import units
from hazeline.runtime import materialize, with_columns_evaluated_once

CLEAR = "Clear"
ATTRIBUTION_WINDOW_HOURS = 24
_DENSITY_ORDER = ["Other", *DENSITY_CLASSES]
_LOCATION_DAY_KEY = ["latitude", "longitude", "day"]


def _explode_plume_polygons(plumes: DataFrame) -> DataFrame:
    """Group plumes by geometry and time span, give each group a ``shape`` id, and return one row per ``polygon``."""
    density_rank = F.greatest(
        F.array_position(F.lit(_DENSITY_ORDER), F.col("density_class")), F.lit(1)
    ).cast("int")
    return materialize(
        plumes.filter(F.col("start_utc") <= F.col("end_utc"))
        .groupBy("start_utc", "end_utc", "geom")
        .agg(F.count("*").alias("plumes"), F.max(density_rank).alias("thickness"))
        .withColumn("shape", F.monotonically_increasing_id())
        .withColumn("polygon", F.explode("geom"))
        .drop("geom")
    )


def _join_polygons_by_day(
    points: DataFrame, polygons: DataFrame, lookback_hours: int = 0
) -> DataFrame:
    """Join points to containing polygons whose time span, extended back by ``lookback_hours``, overlaps their ``day``."""
    # Clamp to the points' date range so a plume with an outlier date doesn't explode into too many days.
    min_day, max_day = (
        F.lit(day).cast("date")
        for day in points.agg(F.min("day"), F.max("day")).first()
    )
    start_day = F.greatest(
        times.day(times.plus_hours("start_utc", -lookback_hours)), min_day
    )
    end_day = F.least(times.day("end_utc"), max_day)
    polygons_in_range = polygons.filter(min_day.isNotNull() & (start_day <= end_day))
    return points_in_polygons(
        points,
        polygons_in_range.withColumn("day", F.explode(F.sequence(start_day, end_day))),
        on=["day"],
    )


def with_smoke(history: DataFrame, plumes: DataFrame) -> DataFrame:
    """Return each located reading with the number of ``plumes`` covering it and their densest ``smoke_class``.

    Units rarely move, so the spatial join runs once per location and day. It yields a short list of smoke
    intervals (whole minutes within the day), which is then filtered by each reading's timestamp.
    """
    readings = history.filter(sphere.is_located()).withColumns(
        {"day": times.day("utc_ts"), "pm25": units.pm25()}
    )
    location_days = materialize(readings.select(_LOCATION_DAY_KEY).distinct())
    day_start = F.col("day").cast("timestamp_ntz")
    spans = (
        _join_polygons_by_day(location_days, _explode_plume_polygons(plumes))
        .distinct()
        .groupBy(
            *_LOCATION_DAY_KEY,
            F.greatest("start_utc", day_start).alias("start"),
            F.least("end_utc", times.plus_hours(day_start, 24)).alias("end"),
        )
        .agg(F.sum("plumes").alias("plumes"), F.max("thickness").alias("thickness"))
        .groupBy(_LOCATION_DAY_KEY)
        .agg(
            F.collect_list(F.struct("start", "end", "plumes", "thickness")).alias(
                "spans"
            )
        )
    )
    active_spans = F.filter(
        "spans", lambda span: F.col("utc_ts").between(span["start"], span["end"])
    )
    max_density_rank = F.coalesce(F.array_max("spans.thickness"), F.lit(0))
    plume_count = F.aggregate(
        "spans.plumes", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return with_columns_evaluated_once(
        lookup(readings, spans, _LOCATION_DAY_KEY), spans=active_spans
    ).select(
        *units.UNIT_KEY,
        "utc_ts",
        "pm25",
        F.lit([CLEAR, *_DENSITY_ORDER])[max_density_rank].alias("smoke_class"),
        F.coalesce(plume_count, F.lit(0)).alias("plumes"),
    )


def get_readings_under_smoke(history: DataFrame, plumes: DataFrame) -> DataFrame:
    """Return the readings covered by at least one plume."""
    return with_smoke(history, plumes).filter(F.col("smoke_class") != CLEAR)


def summarize_by_smoke_class(history: DataFrame, plumes: DataFrame) -> DataFrame:
    """Summarize trusted PM2.5 readings by source and smoke class, including clear conditions."""
    keys = ["source", "smoke_class"]
    trusted_readings = history.filter(air.is_trusted() & units.pm25().isNotNull())
    pm25_histogram = histogram(
        with_smoke(trusted_readings, plumes), keys, "pm25", "unit_id"
    )
    pm25, row_count = F.col("pm25"), F.col("rows")
    return (
        pm25_histogram.groupBy(keys)
        .agg(
            F.sum(row_count).alias("readings"),
            F.sum("distinct").alias("units"),
            (F.sum(pm25 * row_count) / F.sum(row_count)).alias("mean_pm25"),
            (
                F.sum(F.when(pm25 > air.MODERATE_PM25, row_count).otherwise(0))
                / F.sum(row_count)
            ).alias("share_above"),
        )
        .join(exact_percentiles(pm25_histogram, keys, "pm25", median_pm25=50), keys)
        .select(*keys, "readings", "units", "mean_pm25", "median_pm25", "share_above")
    )


def summarize_by_fire(
    history: DataFrame,
    plumes: DataFrame,
    detections: DataFrame,
    lookback_hours: int = ATTRIBUTION_WINDOW_HOURS,
) -> DataFrame:
    """Summarize the plumes attributed to each fire: their count, time range and the air quality under them.

    A plume is attributed to a fire if it covers one of the fire's ``detections`` (location, ``utc_ts`` and ``fire_id``)
    made during its time span or up to ``lookback_hours`` earlier. Fires with no plumes are omitted. A reading counts
    once for each fire whose smoke covered it, regardless of status; ``shared_readings`` also count for another fire.
    """
    polygons = _explode_plume_polygons(plumes)
    fire_detections = detections.filter(F.isnotnull("fire_id")).withColumn(
        "day", times.day("utc_ts")
    )
    attributions = materialize(
        _join_polygons_by_day(
            materialize(
                fire_detections.select(*_LOCATION_DAY_KEY, "utc_ts", "fire_id")
            ),
            polygons,
            lookback_hours,
        )
        .filter(
            F.col("utc_ts").between(
                times.plus_hours("start_utc", -lookback_hours), F.col("end_utc")
            )
        )
        .select("fire_id", "shape", "plumes", "start_utc", "end_utc")
        .distinct()
    )
    plume_stats = attributions.groupBy("fire_id").agg(
        F.sum("plumes").alias("plumes"),
        F.min("start_utc").alias("first_smoke"),
        F.max("end_utc").alias("last_smoke"),
    )

    exposures = materialize(
        _aggregate_by_plume_set(
            history, polygons.join(attributions, "shape", "left_semi")
        )
    )
    plume_set_shapes = (
        exposures.select("sky").distinct().withColumn("shape", F.explode("sky"))
    )
    source_fires = materialize(
        plume_set_shapes.join(attributions, "shape").select("sky", "fire_id").distinct()
    )
    source_fires = lookup(
        source_fires,
        source_fires.groupBy("sky").agg(F.count("*").alias("fires")),
        ["sky"],
    )
    count_exprs = {
        "readings": F.sum("readings"),
        "units": F.count_distinct(*units.UNIT_KEY),
        "unhealthy_readings": F.sum("unhealthy_readings"),
        "shared_readings": F.sum(F.when(F.col("fires") > 1, F.col("readings"))),
    }
    reading_stats = (
        salted_join(exposures, source_fires, ["sky"])
        .groupBy("fire_id")
        .agg(
            *[expr.alias(name) for name, expr in count_exprs.items()],
            F.max("max_aqi").alias("max_aqi"),
        )
    )
    return plume_stats.join(reading_stats, "fire_id", "left").fillna(
        0, list(count_exprs)
    )


def _aggregate_by_plume_set(history: DataFrame, polygons: DataFrame) -> DataFrame:
    """Aggregate each unit's readings by ``sky``, the non-empty set of plume shapes covering them.

    Neighbouring units and consecutive readings share a plume set, so its source fires are looked up only once.
    """
    readings = history.filter(sphere.is_located()).withColumn(
        "day", times.day("utc_ts")
    )
    daily_shapes = (
        _join_polygons_by_day(
            materialize(readings.select(_LOCATION_DAY_KEY).distinct()), polygons
        )
        .groupBy(_LOCATION_DAY_KEY)
        .agg(
            F.sort_array(
                F.collect_set(F.struct("shape", "start_utc", "end_utc"))
            ).alias("passing")
        )
    )
    active_shapes = F.filter(
        "passing",
        lambda shape: F.col("utc_ts").between(shape["start_utc"], shape["end_utc"]),
    )
    return (
        with_columns_evaluated_once(
            lookup(readings, daily_shapes, _LOCATION_DAY_KEY, "inner"),
            sky=active_shapes["shape"],
        )
        .filter(F.size("sky") > 0)
        .groupBy("sky", *units.UNIT_KEY)
        .agg(
            F.count("*").alias("readings"),
            F.count_if(air.aqi("nowcast") > air.MODERATE_AQI).alias(
                "unhealthy_readings"
            ),
            F.max(air.aqi("nowcast")).alias("max_aqi"),
        )
    )
