"""Basic file operations on any file system that Spark supports (local, HDFS, object stores)."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession


class Storage:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, for readers that are unaware of Hadoop's default file system."""
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def size_of_few(self, path: str, most_files: int) -> int | None:
        """Like :meth:`size`, but return None on a subdirectory or over ``most_files`` files to avoid large listings."""
        entries = self._fs.listStatusIterator(self._path(path))
        total_bytes = 0
        while entries.hasNext():
            entry, most_files = entries.next(), most_files - 1
            if most_files < 0 or entry.isDirectory():
                return None
            total_bytes += entry.getLen()
        return total_bytes

    def modified_millis(self, path: str) -> int:
        return self._fs.getFileStatus(self._path(path)).getModificationTime()

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's non-hidden entries, or an empty list if it doesn't exist."""
        if not self.exists(directory):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    @contextmanager
    def create(self, path: str) -> Iterator[Any]:
        """Open a new file for binary writing; raise if it already exists."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            yield stream

    @contextmanager
    def replace(self, path: str) -> Iterator[Any]:
        """Like :meth:`create`, but atomically replace any existing file once writing completes."""
        parent_dir, _, name = path.rpartition("/")
        temp_path = self._path(f"{parent_dir}/.{name}.{uuid.uuid4().hex}")
        target_path = self._path(path)
        # Bypass checksums locally: they live in a sidecar file that can't be renamed atomically with the data file.
        is_local = self._fs.getUri().getScheme() == "file"
        fs = self._fs.getRawFileSystem() if is_local else self._fs
        with closing(fs.create(temp_path, False)) as stream:
            yield stream
        if not is_local:
            hadoop = self._spark._jvm.org.apache.hadoop.fs
            rename_options = self._spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            rename_options[0] = hadoop.Options.Rename.OVERWRITE
            hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
                temp_path, target_path, rename_options
            )
        elif not fs.rename(temp_path, target_path):
            raise OSError(f"{path} could not be replaced")

    def copy_into(self, output_stream: Any, path: str, offset: int = 0) -> None:
        """Copy a file, starting at ``offset``, to an output stream opened by :meth:`create`."""
        with closing(self._fs.open(self._path(path))) as input_stream:
            input_stream.seek(offset)
            input_stream.transferTo(output_stream)

    def move(self, path: str, target_path: str) -> None:
        """Rename a file; raise if the target already exists."""
        if self.exists(target_path) or not self._fs.rename(
            self._path(path), self._path(target_path)
        ):
            raise FileExistsError(target_path)

    def new_scratch_folder(self, parent_dir: str, name: str) -> str:
        """Create a temporary directory that is deleted on application exit; raise if it already exists."""
        scratch_dir = f"{parent_dir}/{name}"
        if self.exists(scratch_dir) or not self._fs.mkdirs(self._path(scratch_dir)):
            raise FileExistsError(scratch_dir)
        self._fs.deleteOnExit(self._path(scratch_dir))
        return scratch_dir
