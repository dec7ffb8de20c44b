"""Read an input table from PostgreSQL through Spark's JDBC source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from hazeline.functions import geometry, times
from hazeline.settings import DatabaseTable
from hazeline.sources.schemas import SCHEMAS


def read(spark: SparkSession, name: str, source: DatabaseTable) -> DataFrame:
    """Read the input table ``name`` with its declared schema; fail if the source is missing a column.

    JDBC has no geometry type, so geometries are queried from PostGIS as GeoJSON at full double precision.
    """
    schema = StructType.fromDDL(SCHEMAS[name])
    select_list = ", ".join(
        "ST_AsGeoJSON(geom, 17) AS geom" if field == "geom" else field
        for field in schema.names
    )
    query = f"(SELECT {select_list} FROM {source.table}) AS {name}"
    df = spark.read.load(
        format="jdbc",
        url=source.url,
        dbtable=query,
        preferTimestampNTZ=True,
        **source.options,
    )
    converted_cols = {
        field.name: times.to_naive_utc(field.name)
        for field in df.schema
        if field.dataType == TimestampType()
    }
    if "geom" in schema.names:
        geojson = F.from_json("geom", "type string, coordinates string")
        converted_cols["geom"] = geometry.from_geojson(
            geojson["type"], geojson["coordinates"]
        )
    return df.withColumns(converted_cols).select(
        *[F.col(field.name).cast(field.dataType) for field in schema]
    )
