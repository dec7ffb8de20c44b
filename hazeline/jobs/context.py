"""Input tables and warehouse for a single job run."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from hazeline.runtime import get_shared_dir, unique_name
from hazeline.settings import Settings
from hazeline.sinks.warehouse import Warehouse
from hazeline.sources.tables import Tables


class Run:
    """Resolved job configuration. ``settings`` includes the warehouse path, so it can be passed to other jobs."""

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings) -> None:
        warehouse_dir = (
            settings.warehouse or f"{get_shared_dir(spark)}/{unique_name('warehouse')}"
        )
        self.spark = spark
        self.settings = replace(settings, warehouse=warehouse_dir)
        self.inputs = Tables(spark, data_dir, settings.sources)
        self.warehouse = Warehouse(
            spark, warehouse_dir, settings.schema, settings.tables
        )
        self.published = (settings.published or f"{warehouse_dir}/published").rstrip(
            "/"
        )

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table in its own commit and return the new contents."""
        with self.warehouse.commit(table) as commit:
            commit.replace(table, df)
        return commit.read(table)
