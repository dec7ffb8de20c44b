"""Data quality checks for the feeds: file validity, delivery gaps, schema drift and freshness."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions import air, times
from hazeline.operators.joins import lookup
from hazeline.operators.ordered import exact_percentiles, histogram, find_time_gaps
from hazeline.plans import detections, sensors
from hazeline.runtime import materialize, with_columns_evaluated_once
from hazeline.sources import documents
from hazeline.sources.schemas import FILE_COLUMNS

FILE_TABLES = ("monitor_files", "detect_files", "smoke_files", "exclusion_files")

# Fetch interval of each GeoJSON feed, in minutes.
FETCH_MINUTES = {"monitor_files": 60, "detect_files": 360, "smoke_files": 180}

# A fetch counts as missed after this many intervals; shorter delays are normal schedule jitter.
MISSED_AFTER_INTERVALS = 1.75


def _parse_features(table: str, feature_schema: str) -> Column:
    return documents.features(
        "body",
        feature_schema,
        ignore_trailing_text=table == "detect_files",
        optional=table == "smoke_files",
    )


def _union_geojson_feeds(
    tables: dict[str, DataFrame], feature_schema: str
) -> DataFrame:
    """Union the file tables named in :data:`FETCH_MINUTES`, adding ``feed`` and the parsed ``features``."""
    feeds = {
        "monitor_files": F.col("feed"),
        "detect_files": F.lit("detects"),
        "smoke_files": F.lit("smoke"),
    }
    parsed_tables = [
        with_columns_evaluated_once(
            files, features=_parse_features(table, feature_schema)
        ).select(
            feeds[table].alias("feed"),
            F.lit(FETCH_MINUTES[table]).alias("fetch_minutes"),
            *FILE_COLUMNS,
            "features",
        )
        for table, files in tables.items()
    ]
    return reduce(DataFrame.union, parsed_tables)


def verdicts(tables: dict[str, DataFrame]) -> DataFrame:
    """Validate each file in the given :data:`FILE_TABLES` and compute a ``fingerprint`` of all columns except its id.

    The body is retained only for files that fail to parse.
    """

    def validate_files(table: str, files: DataFrame) -> DataFrame:
        body = F.col("body")
        is_list = table == "exclusion_files"
        items = (
            documents.array_elements("body")
            if is_list
            else _parse_features(table, documents.MINIMAL_FEATURE_SCHEMA)
        )
        verdict = (
            detections.verdict("items")
            if table == "detect_files"
            else documents.verdict(body, "items")
        )
        metadata_cols = [
            F.col(name).cast("string")
            for name in files.columns
            if name not in ("file_id", "body")
        ]
        return with_columns_evaluated_once(files, items=items).select(
            F.lit(table).alias("table_name"),
            *FILE_COLUMNS,
            verdict.alias("verdict"),
            F.array_size("items").cast("bigint").alias("elements"),
            F.octet_length(body).cast("bigint").alias("body_bytes"),
            F.to_json(F.array(*metadata_cols, F.sha2(body, 256))).alias("fingerprint"),
            F.when(F.isnull("items"), body).alias("body"),
        )

    return reduce(
        DataFrame.unionByName,
        (validate_files(table, files) for table, files in tables.items()),
    )


def with_redeliveries(validated_files: DataFrame) -> DataFrame:
    """Flag the files in :func:`verdicts` output that duplicate a file with a lower id."""
    dedup_keys = ["table_name", "fingerprint"]
    return lookup(
        validated_files,
        validated_files.groupBy(dedup_keys).agg(F.min("file_id").alias("first_id")),
        dedup_keys,
    ).select(
        "table_name",
        *FILE_COLUMNS,
        "verdict",
        "elements",
        "body_bytes",
        (F.col("file_id") > F.col("first_id")).alias("redelivered"),
    )


def find_delivery_gaps(tables: dict[str, DataFrame]) -> DataFrame:
    """Find periods of one or more fetches in which a sector received no valid file from a GeoJSON feed.

    An ongoing gap is measured up to the feed's latest fetch in any sector. A sector whose first files
    are invalid has a gap starting at its first fetch, with a null ``last_seen``.
    """
    files = _union_geojson_feeds(tables, documents.MINIMAL_FEATURE_SCHEMA)
    fetches = materialize(
        files.withColumn("is_unbroken", F.isnotnull("features")).drop("features")
    )
    fetches = lookup(
        fetches,
        fetches.groupBy("feed").agg(F.max("fetched_at").alias("last_fetch")),
        ["feed"],
    )
    keys = ["feed", "sector_id", "fetch_minutes", "last_fetch"]
    gap_threshold_mins = F.ceil(F.col("fetch_minutes") * MISSED_AFTER_INTERVALS)
    subsequent_gaps = find_time_gaps(
        fetches.filter("is_unbroken"),
        keys,
        "fetched_at",
        gap_threshold_mins,
        F.col("last_fetch"),
    )
    first_valid_fetch = F.min(F.when(F.col("is_unbroken"), F.col("fetched_at")))
    initial_gaps = (
        fetches.groupBy(keys)
        .agg(
            F.min("fetched_at").alias("first_fetch"),
            first_valid_fetch.alias("next_seen"),
        )
        .filter(~F.col("next_seen").eqNullSafe(F.col("first_fetch")))
        .withColumn(
            "gap_mins",
            times.minutes_between("first_fetch", F.coalesce("next_seen", "last_fetch")),
        )
    )
    return subsequent_gaps.unionByName(
        initial_gaps.drop("first_fetch"), allowMissingColumns=True
    ).drop(*keys[2:])


def summarize_property_drift(tables: dict[str, DataFrame]) -> DataFrame:
    """Count, per feed and day, the features and files with and without each property, and its null and string values.

    Counts are computed within each parsed file before any shuffle. A row with a null ``property`` carries the totals.
    """
    files = _union_geojson_feeds(
        tables, "struct<properties: map<string, variant>>"
    ).select(
        "feed",
        times.day("fetched_at").alias("fetch_date"),
        F.col("features.properties").alias("objects"),
    )
    property_names = F.array_distinct(
        F.flatten(
            F.array_compact(F.transform("objects", lambda props: F.map_keys(props)))
        )
    )
    value_types = F.transform(
        F.filter("objects", lambda props: F.map_contains_key(props, F.col("property"))),
        lambda props: F.coalesce(
            F.schema_of_variant(props[F.col("property")]), F.lit("VOID")
        ),
    )

    def count_values_of_type(value_type: str) -> Column:
        return F.sum(F.size("kinds") - F.size(F.array_remove("kinds", value_type)))

    file_properties = files.filter(F.size("objects") > 0).withColumn(
        "property", F.explode(F.array_append(property_names, F.lit(None)))
    )
    property_counts = materialize(
        with_columns_evaluated_once(file_properties, kinds=value_types)
        .groupBy("feed", "fetch_date", "property")
        .agg(
            F.sum(F.size("kinds")).alias("features_with"),
            count_values_of_type("VOID").alias("null_values"),
            count_values_of_type("STRING").alias("string_values"),
            F.sum(F.size("objects")).alias("features"),
            F.count("*").alias("files"),
        )
    )
    totals = property_counts.filter(F.isnull("property")).select(
        "feed",
        "fetch_date",
        F.col("features").alias("all_features"),
        F.col("files").alias("all_files"),
    )
    return (
        property_counts.filter(F.isnotnull("property"))
        .join(totals, ["feed", "fetch_date"])
        .withColumns(
            {
                "features_without": F.col("all_features") - F.col("features_with"),
                "files_without": F.col("all_files") - F.col("files"),
            }
        )
        .drop("features", "files", "all_features", "all_files")
    )


def latency_report(
    monitor_readings: DataFrame, sensor_readings: DataFrame
) -> DataFrame:
    """Summarize reading latency per feed and fetch hour, with exact percentiles."""
    hour = times.hour_number("fetched_at").alias("hour")
    columns = ["feed", hour, F.col("unit_id").cast("string"), "latency_mins"]
    sensor_readings = sensor_readings.withColumn("feed", F.lit(sensors.FEED))
    all_readings = monitor_readings.select(columns).union(
        sensor_readings.select(columns)
    )
    keys = ["feed", "hour"]
    latency_histogram = histogram(all_readings, keys, "latency_mins", "unit_id")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    statuses = {"fresh": air.FRESH, "late": air.LATE, "stale": air.STALE}
    totals = latency_histogram.groupBy(keys).agg(
        F.sum("rows").alias("readings"),
        F.sum("distinct").alias("units"),
        *[
            count_rows_where(air.latency_status("latency_mins") == code).alias(name)
            for name, code in statuses.items()
        ],
        count_rows_where(F.col("latency_mins") < 0).alias("future"),
    )
    percentiles = {"median_latency": 50, "p95_latency": 95, "max_latency": 100}
    report = totals.join(
        exact_percentiles(latency_histogram, keys, "latency_mins", **percentiles), keys
    )
    return report.withColumn("hour", times.hour_start("hour")).withColumnRenamed(
        "hour", "fetch_hour"
    )
