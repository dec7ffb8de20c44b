"""A read-only lookup table from 64-bit hashes to short rows of integers, stored as memory-mapped sorted arrays.

The leading bits of a hash select its shard. Each shard is a file of unsigned 64-bit integers: a header with the count
and width of its distinct rows, the rows themselves, and the sorted entries. An entry holds the remaining hash bits,
with the lowest replaced by its row index. There are few distinct rows, so an entry takes about eight bytes and retains
about 50 hash bits in addition to the shard bits.
"""

import hashlib
import mmap
import uuid
from dataclasses import dataclass, field
from pathlib import Path
from typing import NamedTuple

import numpy as np
from pyarrow import fs
from pyspark import SparkFiles

from hazeline.llm.arrays import changes, mix64

_MAX_OPEN_SHARDS = 512


class _Shard(NamedTuple):
    rows: np.ndarray
    entries: np.ndarray

    @property
    def row_mask(self) -> np.uint64:
        return _row_mask(self.rows.shape[1])


@dataclass(frozen=True)
class ShardedHashTable:
    """A lookup table stored at the URI ``folder``, with ``2 ** shard_bits`` shards and rows of ``width`` integers."""

    folder: str
    shard_bits: int
    width: int
    _open: dict[int, _Shard | None] = field(
        default_factory=dict, repr=False, compare=False
    )

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> 1 >> (63 - self.shard_bits)

    def write(self, shard_id: int, hashes: np.ndarray, values: np.ndarray) -> None:
        """Write a shard's sorted, distinct hashes and their ``values`` (one column per hash).

        The write is atomic and idempotent: a retried task writes the same bytes.
        """
        digests = np.zeros(len(hashes), np.uint64)
        for field_values in values:
            digests = mix64(digests + field_values)
        _, first_indices, row_indices = np.unique(
            digests, return_index=True, return_inverse=True
        )
        entries = hashes << self.shard_bits & ~_row_mask(
            len(first_indices)
        ) | row_indices.view(np.uint64)
        filesystem, folder = fs.FileSystem.from_uri(self.folder)
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(
            temp_path := f"{folder}/.{uuid.uuid4().hex}"
        ) as stream:
            for section in (
                np.array([len(first_indices), self.width]),
                values[:, first_indices],
                entries,
            ):
                stream.write(section.astype("<u8").tobytes())
        filesystem.move(temp_path, f"{folder}/{shard_id:06d}.hashes")

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return a column of values per hash, or zeros if missing. Each shard is searched once, in ascending order."""
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        values = np.zeros((self.width, len(unique_hashes)), np.uint64)
        shard_ids = self.shard_of(unique_hashes)
        starts = np.flatnonzero(changes(shard_ids)).tolist()
        for start, end in zip(starts, [*starts[1:], len(unique_hashes)]):
            if shard := self._shard(int(shard_ids[start])):
                mask = shard.row_mask
                keys = unique_hashes[start:end] << self.shard_bits & ~mask
                diff = (
                    shard.entries.take(shard.entries.searchsorted(keys), mode="clip")
                    ^ keys
                )
                values[:, start:end] = shard.rows.take(
                    (diff & mask).view(np.int64), axis=1
                ) * (diff <= mask)
        return values.take(inverse, axis=1)

    def tally(self, shard_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's distinct rows (one array column each) and the number of entries referencing each row."""
        if not (shard := self._shard(shard_id)):
            return np.zeros((self.width, 0), np.int64), np.zeros(0, np.int64)
        return shard.rows.astype(np.int64), np.bincount(
            (shard.entries & shard.row_mask).view(np.int64)
        )

    def _shard(self, shard_id: int) -> _Shard | None:
        if shard_id not in self._open:
            if len(self._open) >= _MAX_OPEN_SHARDS:
                self._open.popitem()
            self._open[shard_id] = _mmap_shard(f"{self.folder}/{shard_id:06d}.hashes")
        return self._open[shard_id]


def _row_mask(num_rows: int) -> np.uint64:
    return np.uint64((1 << (num_rows - 1).bit_length()) - 1)


def _mmap_shard(uri: str) -> _Shard | None:
    """Memory-map a shard, or return None if it has no hashes. Remote files are downloaded once per executor."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    if not filesystem.get_file_info(path).is_file:
        return None
    if not isinstance(filesystem, fs.LocalFileSystem):
        local_path = Path(
            SparkFiles.getRootDirectory(), hashlib.sha256(uri.encode()).hexdigest()
        )
        if not local_path.exists():
            fs.copy_files(
                path,
                temp_path := f"{local_path}.{uuid.uuid4().hex}",
                source_filesystem=filesystem,
            )
            Path(temp_path).replace(local_path)
        path = local_path
    with open(path, "rb") as file:
        data = np.frombuffer(
            mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), "<u8"
        )
    num_rows, width = data[:2].tolist()
    return _Shard(
        data[2 : 2 + num_rows * width].reshape(width, num_rows),
        data[2 + num_rows * width :],
    )
