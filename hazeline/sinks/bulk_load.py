"""Export tables as files in PostgreSQL's COPY text format, with a psql script that loads them in one transaction."""

import struct
import uuid
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions import geometry
from hazeline.operators.rings import Rings
from hazeline.settings import validate_identifier
from hazeline.storage import Storage

NULL = r"\N"
_ESCAPES = {"\\": r"\\", "\t": r"\t", "\n": r"\n", "\r": r"\r"}

# Little-endian headers for a WKB polygon and for an EWKB multipolygon with an SRID.
_WKB_POLYGON_HEADER = struct.pack("<BI", 1, 3)
_EWKB_MULTIPOLYGON_HEADER = struct.pack("<BII", 1, 6 | 0x20000000, geometry.SRID)


def export(df: DataFrame, folder: str, schema: str, table: str) -> dict[str, int | str]:
    """Write the data files to a new subfolder, validate them, and only then replace ``<folder>/<table>.sql``.

    Each script references its own data files, so the previous export stays intact until the script is replaced. Run it
    from ``folder``. Returns the ``script`` and the ``row_count``, ``null_fields`` and ``geometries`` counts read back
    from the files.
    """
    target = f'"{validate_identifier(schema)}"."{validate_identifier(table)}"'
    spark = df.sparkSession
    storage = Storage(df.sparkSession, folder)
    data_folder = f"{table}/{uuid.uuid4().hex}"
    df.select(F.concat_ws("\t", *map(_format_copy_field, df.columns))).write.text(
        f"{folder}/{data_folder}", compression="none"
    )

    fields = F.col("fields")
    null_counts = [
        F.count_if(F.get(fields, index) == NULL) for index in range(len(df.columns))
    ]
    geometry_count = (
        F.count("*") - null_counts[df.columns.index("geom")]
        if "geom" in df.columns
        else F.lit(0)
    )
    written_df = spark.read.text(f"{folder}/{data_folder}", lineSep="\n").select(
        F.split("value", "\t").alias("fields")
    )
    malformed_count, *counts = written_df.agg(
        F.count_if(F.size(fields) != len(df.columns)),
        F.count("*"),
        reduce(add, null_counts),
        geometry_count,
    ).first()
    if malformed_count:
        raise ValueError(
            f"{malformed_count} rows of {table} came back with the wrong number of fields"
        )

    columns = ", ".join(f'"{validate_identifier(name)}"' for name in df.columns)
    copy_commands = [
        rf"\copy {target} ({columns}) FROM '{data_folder}/{name}' WITH (FORMAT text, ENCODING 'UTF8')"
        for name in storage.names(f"{folder}/{data_folder}")
    ]
    script = "\n".join(
        [
            r"\set ON_ERROR_STOP on",
            "BEGIN;",
            f"TRUNCATE {target};",
            *copy_commands,
            "COMMIT;",
            "",
        ]
    )
    with storage.replace(f"{folder}/{table}.sql") as stream:
        stream.write(script.encode())
    return {
        **dict(zip(("row_count", "null_fields", "geometries"), counts)),
        "script": script,
    }


def _format_copy_field(name: str) -> Column:
    if name == "geom":
        text = F.hex(
            F.arrow_udf(_encode_ewkb, "binary")(
                F.when(geometry.is_usable(), F.col("geom"))
            )
        )
    else:
        text = F.col(name).cast("string")
        for character, escape in _ESCAPES.items():
            text = F.replace(text, F.lit(character), F.lit(escape))
    return F.coalesce(text, F.lit(NULL))


def _encode_ewkb(geometries: pa.Array) -> pa.Array:
    def rows_to_binary(values: np.ndarray, byte_width: int) -> pa.Array:
        return pa.Array.from_buffers(
            pa.binary(byte_width), len(values), [None, pa.py_buffer(values)]
        ).cast(pa.binary())

    points, *level_offsets = Rings.from_arrow(geometries)
    encoded = rows_to_binary(points.astype("<f8"), 16)
    for offsets, header in zip(
        level_offsets, (b"", _WKB_POLYGON_HEADER, _EWKB_MULTIPOLYGON_HEADER)
    ):
        payloads = pc.binary_join(
            pa.ListArray.from_arrays(offsets.astype(np.int32), encoded), b""
        )
        encoded = pc.binary_join_element_wise(
            header, rows_to_binary(np.diff(offsets).astype("<u4"), 4), payloads, b""
        )
    return pc.if_else(geometries.is_valid(), encoded, None)
