"""Test JDBC reads and writes. Spark's reader and writer are mocked, so no database is required."""

from datetime import datetime

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from hazeline import DatabaseTable
from hazeline.functions.geometry import GEOMETRY
from hazeline.sinks import database
from hazeline.sources.schemas import SCHEMAS
from hazeline.sources.tables import Tables
from tests.support import box, ring

# The URL and password are dummy values for these tests.
TABLE = DatabaseTable(
    "jdbc:postgresql://db.invalid/maps", "fires.outlines", {"password": "made-up"}
)


def test_jdbc_read_converts_geojson_and_zoned_timestamps_to_declared_types(
    spark, monkeypatch
):
    read_options = {}
    source_df = spark.sql(
        """SELECT 7 AS fire_id, NULL AS irwin_id, 'Dry Creek' AS incident_name, NULL AS incident_type,
                  1.50 AS cumulative_acres, double('NaN') AS cumulative_ha,
                  TIMESTAMP '2025-11-03 00:00:00-08:00' AS last_modified,
                  '{"type":"Polygon","coordinates":[[[0,0],[1,0],[0,1.5],[0,0]]]}' AS geom"""
    )
    monkeypatch.setattr(
        DataFrameReader,
        "load",
        lambda _, **options: read_options.update(options) or source_df,
    )
    df = Tables(spark, "unused", {"fire_perimeters": TABLE}).read_checked(
        "fire_perimeters"
    )
    assert (
        "ST_AsGeoJSON(geom, 17) AS geom FROM fires.outlines" in read_options["dbtable"]
        and read_options["password"] == "made-up"
    )
    assert df.dtypes == spark.createDataFrame([], SCHEMAS["fire_perimeters"]).dtypes
    *_, acres, hectares, last_modified, geom = (
        df.first().asDict(recursive=True).values()
    )
    assert (acres, hectares, last_modified) == (1.5, None, datetime(2025, 11, 3, 8))
    assert geom == [[ring((0, 0), (1, 0), (0, 1.5))]]


def test_jdbc_write_serializes_geometry_as_ewkt(spark, monkeypatch):
    captured = {}
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: captured.update(options, rows=writer._df),
    )
    geoms = [
        [
            [box(0, 0, 3, 3), ring((1, 1), (2, 1), (1, 2))],
            [ring((5, 5), (6, 5), (-120.123456789, 6))],
        ],
        [],
        None,
    ]
    database.overwrite_table(
        spark.createDataFrame([(geom,) for geom in geoms], f"geom {GEOMETRY}"), TABLE
    )
    assert (captured["dbtable"], captured["mode"], captured["truncate"]) == (
        "fires.outlines",
        "overwrite",
        "true",
    )
    assert [row.geom for row in captured["rows"].collect()] == [
        "SRID=4326;MULTIPOLYGON(((0.0 0.0,3.0 0.0,3.0 3.0,0.0 3.0,0.0 0.0),(1.0 1.0,2.0 1.0,1.0 2.0,1.0 1.0)),"
        "((5.0 5.0,6.0 5.0,-120.123456789 6.0,5.0 5.0)))",
        None,
        None,
    ]


def test_database_table_hides_password_and_rejects_invalid_identifier():
    assert "made-up" not in repr(TABLE)
    with pytest.raises(ValueError, match="not a plain identifier"):
        DatabaseTable(TABLE.url, "outlines; --")
