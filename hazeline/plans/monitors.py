"""Parse the four hourly GeoJSON monitor feeds: agency monitors, Clarity sensors and two mobile fleets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions import times
from hazeline.functions.values import not_negative, number
from hazeline.operators.versions import membership_changes
from hazeline.plans import snapshots
from hazeline.runtime import materialize, with_columns_evaluated_once
from hazeline.sources import documents

MOBILE_FEEDS = ("airsis", "wrcc")
FEEDS = ("airnow", "clarity", *MOBILE_FEEDS)

FEATURE_SCHEMA = "struct<geometry: struct<coordinates: array<string>>, properties: map<string, string>>"

# Maps each string column to the GeoJSON property it is copied from.
TEXT_PROPERTIES = {
    "unit_id": "monitorID",
    "timezone": "timezone",
    "site_name": "siteName",
    "deployment_type": "deploymentType",
    "device_type": "deviceType",
    "instrument": "instrumentDescription",
    "aqsid": "AQSID",
    "full_aqsid": "fullAQSID",
}

_LINEAGE_COLUMNS = ("file_id", "pos", "sector_id", "fetched_at")
_READING_COLUMNS = (
    "unit_id",
    "latitude",
    "longitude",
    "utc_ts",
    "timezone",
    "raw_pm25",
    "nowcast",
    "site_name",
)
_DERIVED_COLUMNS = ("aqi", "latency_mins", "status")
_DETAIL_COLUMNS = {
    "airnow": ("deployment_type", "device_type", "instrument", "aqsid", "full_aqsid"),
    "clarity": (),
    **dict.fromkeys(
        MOBILE_FEEDS, ("provider", "deployment_type", "aqsid", "full_aqsid")
    ),
}
TABLE_COLUMNS = {
    feed: (
        *_LINEAGE_COLUMNS,
        *_READING_COLUMNS,
        *_DETAIL_COLUMNS[feed],
        *_DERIVED_COLUMNS,
    )
    for feed in FEEDS
}


def parse(files: DataFrame) -> DataFrame:
    """Parse and validate feed files, adding the ``features``, ``verdict`` and ``accepted`` columns.

    Empty files are accepted for mobile fleets, which may have no monitors deployed. In the other feeds an
    empty file means that the export failed.
    """
    return _validate_files(
        files,
        documents.features("body", FEATURE_SCHEMA, tuple(TEXT_PROPERTIES.values())),
    )


def check(files: DataFrame) -> DataFrame:
    """Validate files like :func:`parse`, but more cheaply by skipping the contents of each feature."""
    return _validate_files(
        files, documents.features("body", documents.MINIMAL_FEATURE_SCHEMA)
    )


def _validate_files(files: DataFrame, features: Column) -> DataFrame:
    min_features = F.when(F.col("feed").isin(*MOBILE_FEEDS), 0).otherwise(1)
    return with_columns_evaluated_once(
        files.filter(F.col("feed").isin(*FEEDS)), features=features
    ).withColumns(
        {
            "elements": F.array_size("features"),
            "verdict": documents.verdict("body", "features"),
            "accepted": F.isnotnull("features") & (F.size("features") >= min_features),
        }
    )


def records(parsed: DataFrame) -> DataFrame:
    """Explode features into readings with the columns of all four feeds, marking invalid timestamps as rejected.

    The feeds report the start of the measured hour, whereas ``utc_ts`` is its end. If no feature in a mobile
    fleet's file has a deployment type, all of its monitors are treated as temporary.
    """
    all_temporary = F.col("feed").isin(*MOBILE_FEEDS) & ~documents.has_property(
        "features", "deploymentType"
    )
    features = snapshots.explode_items(
        with_columns_evaluated_once(parsed, all_temporary=all_temporary), "features"
    )
    properties = F.col("item.properties")
    coordinates = F.col("item.geometry.coordinates")
    measurements = with_columns_evaluated_once(
        features,
        utc_ts=times.plus_hours(
            times.parse_time("item.properties.lastValidUTCTime"), 1
        ),
        latitude=number(F.get(coordinates, 1)),
        longitude=number(F.get(coordinates, 0)),
        raw_pm25=number("item.properties.`PM2.5_1hr`"),
        nowcast=number("item.properties.`PM2.5_nowcast`"),
    )
    columns = {name: properties[key] for name, key in TEXT_PROPERTIES.items()}
    columns["deployment_type"] = F.when(F.col("all_temporary"), "Temporary").otherwise(
        columns["deployment_type"]
    )
    columns.update(
        provider=F.upper("feed"),
        raw_pm25=not_negative("raw_pm25"),
        nowcast=not_negative("nowcast"),
    )
    rows = snapshots.with_aqi_and_status(measurements.withColumns(columns))
    has_invalid_timestamp = F.isnotnull("pos") & F.isnull("utc_ts")
    return snapshots.with_rejection_reason(
        rows, F.when(has_invalid_timestamp, "unreadable_time"), F.to_json("item")
    )


def readings(files: DataFrame) -> DataFrame:
    """Parse files into readings, each tagged with its ``feed``."""
    return (
        records(parse(files))
        .filter(F.isnotnull("utc_ts"))
        .select("feed", *TABLE_COLUMNS["airnow"])
    )


def in_force(files: DataFrame) -> DataFrame:
    """Return the latest accepted file per feed and sector."""
    return snapshots.in_force(files, check, ["feed", "sector_id"])


def get_current_readings(files: DataFrame) -> DataFrame:
    """Return the readings from the latest accepted file per feed and sector, without parsing older files."""
    return readings(in_force(files))


def parse_monitor_lists(files: DataFrame) -> DataFrame:
    """Extract each well-formed file's monitor IDs into ``members``, regardless of their readings."""
    features = documents.features(
        "body", "struct<properties: struct<monitorID: string>>", ("monitorID",)
    )
    return (
        with_columns_evaluated_once(files, members=features["properties"]["monitorID"])
        .dropna(subset="members")
        .drop("body")
    )


def get_monitor_list_changes(files: DataFrame) -> DataFrame:
    """Return the monitors added or removed between consecutive well-formed files."""
    return (
        membership_changes(
            materialize(parse_monitor_lists(files)), ["feed", "sector_id"]
        )
        .filter(F.isnotnull("previous_file_id"))
        .select(
            "feed",
            "sector_id",
            "file_id",
            "previous_file_id",
            "fetched_at",
            "unit_id",
            "change_type",
        )
    )
