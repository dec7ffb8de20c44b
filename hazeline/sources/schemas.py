"""Schemas for all input tables."""

from hazeline.functions.geometry import GEOMETRY

_FILE_METADATA_SCHEMA = "file_id bigint, sector_id bigint, fetched_at timestamp_ntz"

# Fetched files are snapshots, applied in SNAPSHOT_ORDER.
FILE_COLUMNS = ("file_id", "sector_id", "fetched_at")
SNAPSHOT_ORDER = ("fetched_at", "file_id")

SCHEMAS = {
    "sensor_readings": """
        sensor_index bigint, fetched_at timestamp_ntz, latitude double, longitude double, utc_ts string,
        epa_pm25 double, epa_nowcast double, timezone string, raw_pm25 double""",
    "monitor_files": f"{_FILE_METADATA_SCHEMA}, feed string, body string",
    "detect_files": f"{_FILE_METADATA_SCHEMA}, body string",
    "smoke_files": f"{_FILE_METADATA_SCHEMA}, last_modified timestamp_ntz, body string",
    "exclusion_files": f"{_FILE_METADATA_SCHEMA}, list_name string, body string",
    "reading_history": """
        unit_id string, utc_ts timestamp_ntz, source string, latitude double, longitude double, timezone string,
        raw_pm25 double, corrected_pm25 double, nowcast double, latency_mins int, status int, site_name string,
        deployment_type string, device_type string, instrument string, aqsid string, full_aqsid string,
        provider string, created_at timestamp_ntz""",
    "unit_outliers": "unit_id string, unit_status int",
    "sensor_names": "unit_id string, location_name string",
    "fire_points": """
        fire_id bigint, source_id string, latitude double, longitude double, incident_name string,
        start_time timestamp_ntz, last_updated timestamp_ntz, fire_type string, fire_cause string,
        fire_behavior string, cumulative_acres double, cumulative_ha double, complex_name string,
        inciweb_url string, calfire_url string, canadian_incident_url string, has_perimeter boolean,
        perimeter_last_updated timestamp_ntz""",
    "fire_perimeters": f"""
        fire_id bigint, irwin_id string, incident_name string, incident_type string, cumulative_acres double,
        cumulative_ha double, last_modified timestamp_ntz, geom {GEOMETRY}""",
    "detect_grid": f"lsd string, last_72hr bigint, geom {GEOMETRY}",
    "outlook_forecasts": """
        objectid bigint, collection_id string, display_name string, author_name string, forecast_date string,
        north double, south double, east double, west double, creation_time timestamp_ntz,
        publication_time timestamp_ntz""",
}
