"""Copy a table to PostgreSQL through Spark's JDBC sink, for use by a tile server."""

from pyspark.sql import DataFrame

from hazeline.functions import geometry
from hazeline.settings import DatabaseTable

# Truncating the table preserves its column types, indexes and grants; untyped strings let PostGIS parse the geometry.
_JDBC_OPTIONS = {
    "truncate": "true",
    "stringtype": "unspecified",
    "batchsize": "10000",
    "numPartitions": "8",
}


def overwrite_table(df: DataFrame, target: DatabaseTable) -> None:
    """Replace the rows of an existing table that has the same columns.

    Each task inserts in its own transaction, so unlike a warehouse commit this is not atomic.
    If readers must never see a partially loaded table, write to a staging table and swap the two.
    """
    if "geom" in df.columns:
        df = df.withColumn("geom", geometry.to_ewkt("geom"))
    options = {**_JDBC_OPTIONS, **target.options}
    df.write.save(
        format="jdbc", mode="overwrite", url=target.url, dbtable=target.table, **options
    )
