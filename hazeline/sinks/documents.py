"""Write documents as static files at stable paths, for map clients that fetch them directly."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from hazeline.runtime import materialize
from hazeline.storage import Storage


def write_documents(documents_df: DataFrame, folder: str) -> DataFrame:
    """Write each ``body`` to its ``path`` under ``folder``; return each path with its ``error``, if any.

    Executors write each document to a temporary file and move it into place, so readers see either the old or the new
    version and task retries are idempotent. The folder must be on a file system that PyArrow supports.
    """
    folder_uri = Storage(documents_df.sparkSession, folder).uri(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(folder_uri)
        for batch in batches:
            errors = [
                _replace(filesystem, f"{root}/{row['path']}", row["body"])
                for row in batch.to_pylist()
            ]
            yield pa.record_batch(
                {"path": batch["path"], "error": pa.array(errors, pa.string())}
            )

    return materialize(
        documents_df.select("path", "body").mapInArrow(
            write_partition, "path string, error string"
        )
    )


def _replace(filesystem: fs.FileSystem, path: str, body: str) -> str | None:
    folder, _, name = path.rpartition("/")
    try:
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(
            temp_path := f"{folder}/.{name}.{uuid.uuid4().hex}"
        ) as stream:
            stream.write(body.encode())
        filesystem.move(temp_path, path)
    except OSError as error:
        return str(error)
    return None
