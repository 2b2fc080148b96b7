"""Driver-side and executor-side access to folders on any shared file system.

Spark's built-in readers skip empty files and names that start with `_` or `.`, and fail on names containing a
colon. Workbook names are user-defined, so files are listed and opened by path inside tasks instead.
"""

import re
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.functions.digests import row_hash
from tallyloom.session import pickle_module_by_value, get_shuffle_partitions

pickle_module_by_value(__name__)

_ROWS_PER_BATCH = 20_000
_FILE_SYSTEM_PATTERN = r"[A-Za-z][A-Za-z0-9+.-]*://[^/]*|file:(?=/)"


class Folder:
    """A folder, resolved against the session's default file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._spark = spark
        self._file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._file_system.makeQualified(hadoop_path)
        self.path: str = self._path.toString()
        self.uri: str = self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def create(self) -> "Folder":
        self._file_system.mkdirs(self._path)
        return self

    def new_temporary(self) -> "Folder":
        """Create a uniquely named subfolder that is deleted when the application exits."""
        temp_folder = Folder(
            self._spark, f"{self.path}/tallyloom_scratch_{uuid.uuid4().hex}"
        ).create()
        self._file_system.deleteOnExit(temp_folder._path)
        return temp_folder

    @contextmanager
    def temporary(self) -> Iterator["Folder"]:
        """Yield a temporary subfolder that is deleted when the block exits."""
        temp_folder = self.new_temporary()
        try:
            yield temp_folder
        finally:
            self._file_system.delete(temp_folder._path, True)
            self._file_system.cancelDeleteOnExit(temp_folder._path)

    def visit(
        self, df: DataFrame, read: Callable[..., Iterable[tuple]], schema: str
    ) -> DataFrame:
        """Flat-map `read(files, *row)` over `df`, where `files` is this folder's `TaskFileSystem`."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        # Each small row represents a whole file, so balance partitions by row count rather than by size.
        # Repartition on a hash: after a `distinct`, Spark would skip a shuffle on the same columns and
        # coalesce the partitions of the earlier shuffle into a single task.
        repartitioned_df = df.repartition(
            get_shuffle_partitions(self._spark), row_hash(*df.columns)
        )
        return repartitioned_df.mapInArrow(
            partial(_map_file_batches, self.uri, read, arrow_schema), schema
        )


class TaskFileSystem:
    """File access within a task. Paths are taken literally and may be folder-relative, absolute or URIs."""

    def __init__(self, folder_uri: str) -> None:
        self._folder_uri = folder_uri
        self._opened: dict[str, tuple[fs.FileSystem, str]] = {}

    def size(self, path: str) -> int | None:
        """Return the file size in bytes, or None if there is no file at `path`."""
        file_system, resolved_path = self._locate(path)
        return file_system.get_file_info(resolved_path).size

    def open(self, path: str) -> pa.NativeFile:
        file_system, resolved_path = self._locate(path)
        return file_system.open_input_file(resolved_path)

    def children(self, path: str) -> Iterator[tuple[str, int | None]]:
        """Yield (path, size) for each direct child of a folder, if it exists. Size is None for subfolders."""
        file_system, resolved_path = self._locate(path)
        for file_info in file_system.get_file_info(
            fs.FileSelector(resolved_path, allow_not_found=True)
        ):
            if file_info.type != fs.FileType.NotFound:
                yield (
                    f"{path}/{file_info.base_name}" if path else file_info.base_name
                ), file_info.size

    def walk(self, path: str, budget: int) -> Iterator[tuple[str, int | None]]:
        """Yield (path, size) for the files under a folder, breadth-first.

        After `budget` entries, finish the current folder and yield the unvisited folders with a size of None.
        """
        pending_folders = deque([path])
        while pending_folders and budget > 0:
            for child, size in self.children(pending_folders.popleft()):
                budget -= 1
                if size is None:
                    pending_folders.append(child)
                else:
                    yield child, size
        yield from ((folder, None) for folder in pending_folders)

    def _locate(self, path: str) -> tuple[fs.FileSystem, str]:
        if uri_match := re.match(_FILE_SYSTEM_PATTERN, path):
            base_uri = f"{uri_match[0]}/"
            path = path[uri_match.end() + 1 :]
        elif path.startswith("/"):
            base_uri = f"{re.match(_FILE_SYSTEM_PATTERN, self._folder_uri)[0]}/"
            path = path[1:]
        else:
            base_uri = self._folder_uri
        if base_uri not in self._opened:
            self._opened[base_uri] = open_in_task(base_uri)
        file_system, root = self._opened[base_uri]
        return file_system, f"{root.rstrip('/')}/{path}"


def open_in_task(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a `Folder.uri` to a PyArrow file system and path."""
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))


def _map_file_batches(
    uri: str, read: Callable, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    task_fs = TaskFileSystem(uri)
    results = (
        result
        for batch in batches
        for row in batch.to_pylist()
        for result in read(task_fs, *row.values())
    )
    while chunk := list(islice(results, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)
