"""Parse raw low-cost sensor CSV files, resolving columns from each file's own header.

Spark's CSV reader maps columns by position and applies one header to all files. Splitting the bodies instead lets
files differ in column order and count, and lets an error page be quarantined like any other malformed body.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from hazeline.functions.values import finite
from hazeline.runtime import with_columns_evaluated_once
from hazeline.sources.schemas import SCHEMAS

# Quotes are only significant around a whole field, so a stray quote does not corrupt other rows.
_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"(?![^,\r\n])|[^,\r\n]*+)'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_BYTE_ORDER_MARK = "\ufeff"


def rows(files_df: DataFrame) -> DataFrame:
    """Return one row per CSV record with its ``pos`` and the feed's columns; empty and unparseable values are null.

    The ``verdict`` is 'ok', 'empty' or 'missing_columns'. A file that is not 'ok', or has no records, yields one row
    with a null ``pos``. The ``body`` is retained only for files that are not 'ok'.
    """
    schema_fields = [
        field
        for field in StructType.fromDDL(SCHEMAS["sensor_readings"])
        if field.name != "fetched_at"
    ]
    lines = F.regexp_extract_all(
        F.ltrim("body", F.lit(_BYTE_ORDER_MARK)), F.lit(_RECORD_PATTERN), 0
    )
    lines_df = with_columns_evaluated_once(files_df, lines=lines)
    with_header_df = with_columns_evaluated_once(
        lines_df,
        header=F.transform(
            _split_fields(F.get("lines", 0)), lambda name: _unquote(name)
        ),
    )
    column_indexes = F.array(
        *[
            F.array_position("header", field.name).cast("int") - 1
            for field in schema_fields
        ]
    )
    has_all_columns = F.array_min("places") >= 0
    validated_df = with_columns_evaluated_once(
        with_header_df, places=column_indexes
    ).withColumns(
        {
            "verdict": F.when(F.col("body") == "", "empty")
            .when(has_all_columns, "ok")
            .otherwise("missing_columns"),
            "body": F.when(has_all_columns, None).otherwise(F.col("body")),
            "lines": F.when(has_all_columns, F.slice("lines", 2, F.size("lines"))),
        }
    )
    records_df = validated_df.select(
        *files_df.columns,
        "verdict",
        "places",
        F.posexplode_outer("lines").alias("pos", "line"),
    )
    value_columns = []
    for index, field in enumerate(schema_fields):
        raw_value = _unquote(
            F.nullif(F.get("fields", F.col("places")[index]), F.lit(""))
        )
        value = raw_value.try_cast(field.dataType)
        value_columns.append(
            (finite(value) if field.dataType == DoubleType() else value).alias(
                field.name
            )
        )
    return with_columns_evaluated_once(
        records_df, fields=_split_fields(F.col("line"))
    ).select(*files_df.columns, "verdict", "pos", *value_columns)


def _split_fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)
