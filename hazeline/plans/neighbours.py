"""Compare units with their spatial neighbours."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions import air, sphere, times
from hazeline.functions.values import not_negative
from hazeline.operators.joins import lookup
from hazeline.operators.spatial import SEARCH_COLUMNS, join_within_km
from hazeline.plans import history as history_plans
from hazeline.plans import units
from hazeline.plans.units import UNIT_KEY
from hazeline.runtime import repartition_by_row_count, materialize

MONITOR_SOURCE = history_plans.PERMANENT.name
SENSOR_SOURCES = (
    history_plans.PURPLE_AIR.name,
    history_plans.CLARITY.name,
    history_plans.AIRNOW_SENSORS.name,
)

MONITOR_RANGE_KM = 50.0
COLLOCATED_KM, COLLOCATED_HOURS = 1.0, 24
NEIGHBOUR_KM, FEWEST_NEIGHBOURS = 5.0, 3
SURFACE_KM = 10.0
SURFACE_NEAREST_KM = 0.1
SURFACE_CELLS_PER_DEGREE = 10

_LOCATION_COLUMNS = ["latitude", "longitude"]
_OTHER_LOCATION_COLUMNS = ("other_latitude", "other_longitude")


def _prefix_location_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumnsRenamed(
        dict(zip(_LOCATION_COLUMNS, _OTHER_LOCATION_COLUMNS))
    )


def find_nearest_monitor(
    positions: DataFrame, radius_km: float = MONITOR_RANGE_KM
) -> DataFrame:
    """Find the nearest permanent monitor, and count those within ``radius_km``, for each unit of another source."""
    positions = materialize(positions)
    is_monitor = F.col("source") == MONITOR_SOURCE
    sites = positions.filter(is_monitor).groupBy(_LOCATION_COLUMNS)
    monitors = sites.agg(
        F.min("unit_id").alias("monitor_id"), F.count("*").alias("monitors")
    )
    other_units = positions.filter(~is_monitor)
    nearest = F.min(F.struct("distance_km", "monitor_id"))
    nearest_by_location = (
        join_within_km(
            other_units.select(_LOCATION_COLUMNS).distinct(),
            _prefix_location_columns(monitors),
            radius_km,
            _OTHER_LOCATION_COLUMNS,
        )
        .groupBy(*SEARCH_COLUMNS, *_LOCATION_COLUMNS)
        .agg(
            nearest["monitor_id"].alias("monitor_id"),
            nearest["distance_km"].alias("distance_km"),
            F.sum("monitors").alias("monitors_in_range"),
        )
    )
    return (
        lookup(other_units, nearest_by_location, _LOCATION_COLUMNS)
        .drop(*SEARCH_COLUMNS, *_LOCATION_COLUMNS)
        .fillna(0, "monitors_in_range")
    )


def collocated_agreement(
    history: DataFrame,
    radius_km: float = COLLOCATED_KM,
    min_hours: int = COLLOCATED_HOURS,
) -> DataFrame:
    """Compute means, RMSE and correlation for each pair of sensor and permanent monitor within ``radius_km``."""
    positions = materialize(units.get_latest_positions(history))
    monitors = positions.filter(F.col("source") == MONITOR_SOURCE).select(
        F.col("unit_id").alias("monitor_id"), *_LOCATION_COLUMNS
    )
    pairs = join_within_km(
        positions.filter(F.col("source").isin(*SENSOR_SOURCES)),
        _prefix_location_columns(monitors),
        radius_km,
        _OTHER_LOCATION_COLUMNS,
    )

    hourly_readings = units.get_latest_per_hour(history, "pm25").filter(
        F.isnotnull("pm25")
    )
    sensor_readings = hourly_readings.filter(
        F.col("source").isin(*SENSOR_SOURCES)
    ).withColumnRenamed("pm25", "sensed")
    monitor_readings = hourly_readings.filter(F.col("source") == MONITOR_SOURCE).select(
        F.col("unit_id").alias("monitor_id"), "hour", F.col("pm25").alias("monitored")
    )
    both_have_variance = (F.min("sensed") < F.max("sensed")) & (
        F.min("monitored") < F.max("monitored")
    )
    correlation = F.try_divide(
        F.covar_pop("sensed", "monitored"),
        F.stddev_pop("sensed") * F.stddev_pop("monitored"),
    )
    return (
        sensor_readings.join(pairs, UNIT_KEY)
        .join(monitor_readings, ["monitor_id", "hour"])
        .groupBy(*UNIT_KEY, "monitor_id", "distance_km")
        .agg(
            F.count("*").alias("hours"),
            F.avg("sensed").alias("sensor_mean"),
            F.avg("monitored").alias("monitor_mean"),
            F.sqrt(F.avg(F.pow(F.col("sensed") - F.col("monitored"), 2))).alias("rmse"),
            F.when(both_have_variance, correlation).alias("correlation"),
        )
        .filter(F.col("hours") >= min_hours)
    )


def check_spatial_outliers(
    history: DataFrame,
    radius_km: float = NEIGHBOUR_KM,
    min_neighbours: int = FEWEST_NEIGHBOURS,
) -> DataFrame:
    """Count the hours in which each unit is far above or below the median of its neighbours within ``radius_km``.

    The median is never computed: a value is far above it if and only if it is far above at least half of
    the neighbours. Neighbours can therefore be counted in the task that joins them, without shuffling pairs.
    The spatial join matches them once per day, with the 24 hourly values packed into an array.
    """
    readings = units.get_latest_per_hour(history, "pm25").selectExpr(
        "*", "floor(hour / 24) AS day", "pmod(hour, 24) AS slot"
    )
    positions = materialize(units.get_latest_positions(history))
    unit_locations = lookup(
        positions,
        positions.groupBy(_LOCATION_COLUMNS).agg((F.count("*") > 1).alias("is_shared")),
        _LOCATION_COLUMNS,
    )
    daily_readings = materialize(
        _to_daily_arrays(readings, UNIT_KEY, "pm25").join(unit_locations, UNIT_KEY)
    )
    unit_value = F.col("own")
    neighbour_value = F.col("values")[F.col("slot")]
    neighbour_count = F.col("units")[F.col("slot")]

    def count_neighbours(predicate: Callable[[Column], Column]) -> Column:
        """Count the neighbours that satisfy ``predicate``, subtracting the unit's self-match."""
        return F.sum(
            F.when(predicate(neighbour_value), neighbour_count).otherwise(0)
        ) - predicate(unit_value).cast("int")

    median_rank = F.ceil(count_neighbours(F.isnotnull) / 2)
    return (
        join_within_km(
            daily_readings,
            _count_values_by_location(daily_readings),
            radius_km,
            _OTHER_LOCATION_COLUMNS,
            on=["day"],
        )
        .select(
            *SEARCH_COLUMNS,
            *UNIT_KEY,
            "day",
            "values",
            "units",
            F.posexplode("pm25").alias("slot", "own"),
        )
        .filter(unit_value.isNotNull())
        .groupBy(*SEARCH_COLUMNS, *UNIT_KEY, "day", "slot", "own")
        .agg(
            count_neighbours(F.isnotnull).alias("neighbours"),
            (
                count_neighbours(lambda value: _is_far_above(unit_value, value))
                >= median_rank
            ).alias("too_high"),
            (
                count_neighbours(lambda value: ~_is_far_above(value, unit_value))
                < median_rank
            ).alias("too_low"),
        )
        .filter(F.col("neighbours") >= min_neighbours)
        .groupBy(*UNIT_KEY)
        .agg(
            F.count("*").alias("checked_hours"),
            F.count_if("too_high").alias("high_hours"),
            F.count_if(F.col("too_low") & ~F.col("too_high")).alias("low_hours"),
        )
        .withColumn(
            "outlier_share",
            (F.col("high_hours") + F.col("low_hours")) / F.col("checked_hours"),
        )
    )


def _to_daily_arrays(
    hourly_rows: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Pivot to one row per key and ``day``, with each of ``columns`` as an array indexed by hour of day (``slot``)."""
    slot_exprs = {
        name: ", ".join(f"max(if(slot = {slot}, {name}, NULL))" for slot in range(24))
        for name in columns
    }
    return hourly_rows.groupBy(*keys, "day").agg(
        *[F.expr(f"array({slots})").alias(name) for name, slots in slot_exprs.items()]
    )


def _count_values_by_location(daily_readings: DataFrame) -> DataFrame:
    """Return each location's hourly ``values`` and the number of ``units`` reporting each value.

    Units at the same location are aggregated, so its row count is bounded by its distinct values in any one hour.
    """
    value_counts = (
        daily_readings.filter("is_shared")
        .select(*_LOCATION_COLUMNS, "day", F.posexplode("pm25").alias("slot", "pm25"))
        .groupBy(*_LOCATION_COLUMNS, "day", "slot", "pm25")
        .count()
        .withColumn(
            "layer",
            F.row_number().over(
                Window.partitionBy(*_LOCATION_COLUMNS, "day", "slot").orderBy("pm25")
            ),
        )
    )
    shared_locations = _to_daily_arrays(
        value_counts, [*_LOCATION_COLUMNS, "layer"], "pm25", "count"
    ).drop("layer")
    single_unit_locations = daily_readings.filter("NOT is_shared").select(
        *_LOCATION_COLUMNS, "day", "pm25", F.array_repeat(F.lit(1), 24)
    )
    return shared_locations.union(single_unit_locations).toDF(
        *_OTHER_LOCATION_COLUMNS, "day", "values", "units"
    )


def _is_far_above(value: Column, reference: Column) -> Column:
    return value > reference * 2 + 10


def interpolate_pm25_grid(
    history: DataFrame, radius_km: float = SURFACE_KM
) -> DataFrame:
    """Interpolate an hourly PM2.5 grid by inverse distance weighting (power 2) of trusted units in ``radius_km``."""
    cells_per_degree = SURFACE_CELLS_PER_DEGREE
    grid_width = 360 * cells_per_degree

    def cells_between(low: Column, high: Column) -> Column:
        first_cell = F.floor(low * cells_per_degree - 0.5)
        return F.sequence(
            first_cell,
            F.least(
                F.floor(high * cells_per_degree - 0.5), first_cell + grid_width - 1
            ),
        ).cast("array<int>")

    def cell_centre(name: str) -> Column:
        return (F.col(name) + 0.5) / cells_per_degree

    latitude = F.col("latitude")
    longitude = F.col("longitude")
    latitude_delta = sphere.max_latitude_delta(radius_km)
    longitude_delta = sphere.max_longitude_delta(latitude, radius_km)
    row_count = history.count()
    weights = (
        repartition_by_row_count(
            units.get_latest_positions(history), row_count, *UNIT_KEY
        )
        .withColumn(
            "cell_y",
            F.explode(
                cells_between(latitude - latitude_delta, latitude + latitude_delta)
            ),
        )
        .withColumn(
            "cell_x",
            F.explode(
                cells_between(longitude - longitude_delta, longitude + longitude_delta)
            ),
        )
        .withColumn(
            "cell_x",
            F.pmod(F.col("cell_x") + grid_width // 2, F.lit(grid_width))
            - grid_width // 2,
        )
        .withColumn(
            "km",
            sphere.distance_km(
                latitude, longitude, cell_centre("cell_y"), cell_centre("cell_x")
            ),
        )
        .filter((F.abs(cell_centre("cell_y")) < 90) & (F.col("km") <= radius_km))
        .select(
            *UNIT_KEY,
            "cell_x",
            "cell_y",
            F.pow(F.greatest("km", F.lit(SURFACE_NEAREST_KM)), -2).alias("weight"),
        )
    )
    pm25 = not_negative("pm25")
    weighted_mean = F.sum(F.col("weight") * pm25) / F.sum("weight")
    readings = units.get_latest_per_hour(
        repartition_by_row_count(history, row_count, *UNIT_KEY), "pm25", "status"
    )
    weighted_readings = readings.filter(F.isnotnull("pm25") & air.is_trusted()).join(
        weights, UNIT_KEY
    )
    cell_key = ["hour", "cell_x", "cell_y"]
    return (
        repartition_by_row_count(
            weighted_readings.select(*cell_key, "weight", "pm25"), row_count, *cell_key
        )
        .groupBy(cell_key)
        .agg(
            F.count("*").alias("units"),
            F.least(F.greatest(weighted_mean, F.min(pm25)), F.max(pm25)).alias("pm25"),
        )
        .select(
            times.hour_start("hour").alias("hour_start"),
            "cell_x",
            "cell_y",
            "units",
            "pm25",
        )
    )
