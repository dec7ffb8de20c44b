"""Helpers for building small input tables and comparing results with the DuckDB reference SQL.

All rows that the tests build, including the corrupted documents, are synthetic.
"""

import inspect
import json
import math
import os
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from importlib import import_module
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from hazeline import crosscheck, jobs, models, reports, streaming
from hazeline.functions.geometry import GEOMETRY
from hazeline.sources.schemas import SCHEMAS

FEED_START = datetime(2025, 11, 3)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "geometry": pa.list_(
        pa.list_(pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()})))
    ),
}


def _discover_public_queries():
    for package in (jobs, reports, streaming, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if name[0] != "_" and list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]:
                    yield name, function


QUERIES = dict(_discover_public_queries())
EXACT_QUERIES = [name for name in QUERIES if crosscheck.has_statement(name)]


def feed_time(hours=0.0, **kwargs):
    """Return the timestamp at the given offset from ``FEED_START``."""
    return FEED_START + timedelta(hours=hours, **kwargs)


def ring(*vertices):
    return [{"x": float(x), "y": float(y)} for x, y in (*vertices, vertices[0])]


def box(west, south, east, north):
    return ring((west, south), (east, south), (east, north), (west, north))


def make_feature_collection(*features):
    return json.dumps(
        {"type": "FeatureCollection", "features": features}, ensure_ascii=False
    )


def monitor(unit, hour=0, pm25=10.0, place=(-120.0, 40.0), **overrides):
    """Build a GeoJSON monitor feature for the hour that starts ``hour`` hours after ``FEED_START``."""
    properties = {
        "monitorID": unit,
        "lastValidUTCTime": str(feed_time(hour)),
        "PM2.5_1hr": pm25,
        "PM2.5_nowcast": pm25,
    }
    return {
        "geometry": {"type": "Point", "coordinates": place},
        "properties": properties | overrides,
    }


def make_detection(
    latitude=40.0, longitude=-120.0, time=1200, day=2025307, **overrides
):
    return {
        "properties": {
            "Lat": latitude,
            "Lon": longitude,
            "YearDay": day,
            "Time": time,
            "FRP": 5.0,
        }
        | overrides
    }


def plume(
    *rings,
    start="2025307 0000",
    end="2025307 0200",
    density="Light",
    satellite="GEO-WEST",
):
    coordinates = [
        [[p["x"], p["y"]] for p in points]
        for points in rings or [box(-121, 39, -119, 41)]
    ]
    properties = {
        "Satellite": satellite,
        "Density": density,
        "Start": start,
        "End": end,
    }
    return {
        "geometry": {"type": "Polygon", "coordinates": coordinates},
        "properties": properties,
    }


def fetched(body, hours=0.0, sector_id=1, **overrides):
    """Build a row for a ``*_files`` table; :class:`InputFolder` assigns sequential file IDs on delivery."""
    return {
        "sector_id": sector_id,
        "fetched_at": feed_time(hours),
        "body": body,
        **overrides,
    }


def make_sensor_row(sensor, hour, fetched_hour, pm25=10.0, **overrides):
    measurements = dict.fromkeys(("epa_pm25", "epa_nowcast", "raw_pm25"), pm25)
    row = {
        "sensor_index": sensor,
        "utc_ts": str(feed_time(hour)),
        "fetched_at": feed_time(fetched_hour),
    }
    return row | {"latitude": 40.0, "longitude": -120.0} | measurements | overrides


def make_stored_row(unit, hour, pm25=10.0, source="purple_air", **overrides):
    measurements = dict.fromkeys(("raw_pm25", "corrected_pm25", "nowcast"), pm25)
    row = {
        "unit_id": unit,
        "source": source,
        "utc_ts": feed_time(hour),
        "created_at": feed_time(hour),
        "status": 0,
    }
    return row | {"latitude": 40.0, "longitude": -120.0} | measurements | overrides


def read_sample_table(name, scale="sf0.001"):
    return pq.read_table(Path(os.environ["TEST_DATA_DIR"], scale, f"{name}.parquet"))


def get_arrow_schema(name):
    fields = (
        field.split()
        for field in SCHEMAS[name].replace(GEOMETRY, "geometry").split(",")
    )
    return pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])


class InputFolder:
    """An input data directory that is populated one Parquet file at a time."""

    def __init__(self, folder):
        self.path = str(folder)
        self._deliveries = count()
        self._file_ids = count(1)
        for name in SCHEMAS:
            self.deliver(name)

    def deliver(self, name, *rows):
        """Append the rows to a table as one Parquet file. Missing columns default to null."""
        rows = (
            [{"file_id": next(self._file_ids), **row} for row in rows]
            if name.endswith("_files")
            else list(rows)
        )
        sequence_no = next(self._deliveries)
        file_path = Path(
            self.path, f"{name}.parquet", f"delivery-{sequence_no:04d}.parquet"
        )
        file_path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.Table.from_pylist(rows, get_arrow_schema(name)), file_path)
        os.utime(file_path, (1_800_000_000 + sequence_no,) * 2)


@contextmanager
def options(spark, changed):
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in changed:
            spark.conf.unset(key)


def run_duckdb_query(data_dir, sql):
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def values(df, *columns):
    """Collect the given columns as a sorted list of tuples, or of scalars for a single column."""
    rows = sorted(map(tuple, df.select(*columns).collect()), key=_sort_key)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(actual, expected):
    """Assert that column names, types and rows match, ignoring row order and comparing doubles with a tolerance."""

    def get_column_types(table):
        return [
            (field.name, "nested" if pa.types.is_nested(field.type) else field.type)
            for field in table.schema
        ]

    assert get_column_types(actual) == get_column_types(expected)
    actual_rows, expected_rows = (
        sorted((tuple(row.values()) for row in t.to_pylist()), key=_sort_key)
        for t in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_reference_sql(df, name, data_dir):
    assert_same_rows(
        df.toArrow(), run_duckdb_query(data_dir, crosscheck.build_statement(name))
    )


def run_queries(spark, data_dir, names):
    """Run queries in a thread pool, as they mostly wait on Spark; return a future for each query's Arrow table."""
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in names
        }


def _same(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-11)
    return one == other


def _sort_key(row):
    def to_comparable(value):
        if isinstance(value, list | dict):
            return repr(value)
        return round(value, 7) if isinstance(value, float) else value

    doubles_last = sorted(
        enumerate(row), key=lambda item: item[1] is None or isinstance(item[1], float)
    )
    return [
        (index, value is None, to_comparable(value)) for index, value in doubles_last
    ]
