"""Arrays that Spark tasks write to the shared folder and workers map into memory.

A table is cut by the leading bits of a 64-bit key into shards.  One task
sorts a shard and saves its arrays; readers map the files, so that all
workers of a machine share one copy in the page cache.  Where the shared
folder is no mounted file system, Spark copies the files to every executor
once.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from quarry.session import checkpoint_dir


@dataclass(frozen=True)
class ArrayFolder:
    """A folder of arrays, each named and cut into 2**bits shards."""

    uri: str
    bits: int
    maps: dict = field(default_factory=dict, repr=False, compare=False)

    def __getstate__(self):
        return {"uri": self.uri, "bits": self.bits, "maps": {}}

    @property
    def shards(self) -> int:
        return 2**self.bits

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - self.bits)).astype(np.int64)

    def save(self, name: str, shard: int, values: np.ndarray) -> None:
        """Write one array; a repeated task replaces it by the same content."""
        system, path = fs.FileSystem.from_uri(self.uri)
        draft = f"{path}/{uuid.uuid4().hex}.draft"
        with system.open_output_stream(draft) as out:
            out.write(pa.py_buffer(np.ascontiguousarray(values)))
        system.move(draft, f"{path}/{name}-{shard}")

    def publish(self, spark: SparkSession, *names: str) -> None:
        """Make the folder readable for workers, once all its arrays are saved.

        Shards of ``names`` that no task had rows for become empty arrays.
        Spark copies a folder only once, so arrays saved later would be missing.
        """
        system, path = fs.FileSystem.from_uri(self.uri)
        saved = {found.base_name for found in system.get_file_info(fs.FileSelector(path))}
        for name in names:
            for shard in range(self.shards):
                if f"{name}-{shard}" not in saved:
                    self.save(name, shard, np.empty(0))
        if not isinstance(system, fs.LocalFileSystem):
            spark.sparkContext.addFile(self.uri, recursive=True)

    def load(self, name: str, shard: int, dtype) -> np.ndarray:
        """Map one array of a published folder; a missing file is an error."""
        if (name, shard) not in self.maps:
            system, path = fs.FileSystem.from_uri(self.uri)
            if not isinstance(system, fs.LocalFileSystem):
                path = SparkFiles.get(os.path.basename(path))
            path = f"{path}/{name}-{shard}"
            self.maps[name, shard] = np.memmap(path, dtype, "r") if os.path.getsize(path) else np.empty(0, dtype)
        return self.maps[name, shard]

    def find(self, name: str, keys: np.ndarray):
        """Yield (shard, which keys, their places) for the keys that sorted array ``name`` holds.

        ``keys`` must be ascending, so that each shard is searched front to back.
        """
        cuts = np.searchsorted(self.shard_of(keys), np.arange(self.shards + 1))
        for shard in np.flatnonzero(np.diff(cuts)):
            stored = self.load(name, int(shard), np.uint64)
            asked = keys[cuts[shard] : cuts[shard + 1]]
            if len(stored):
                place = np.minimum(np.searchsorted(stored, asked), len(stored) - 1)
                held = np.flatnonzero(stored[place] == asked)
                yield int(shard), cuts[shard] + held, place[held]


def new_folder(spark: SparkSession) -> ArrayFolder:
    """An empty folder under the shared checkpoint folder, with a shard per shuffle partition or more."""
    uri = f"{checkpoint_dir(spark).rstrip('/')}/arrays-{uuid.uuid4().hex}"
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(path, recursive=True)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return ArrayFolder(uri, max(1, (partitions - 1).bit_length()))


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of all elements of the given spans, one span after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)
