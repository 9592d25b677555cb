"""Message files straight from a folder, as a table or as a stream.

Spark's own file sources leave out empty files and names that start with a dot
or an underscore, so a folder cannot be accounted for through them. This one
lists every file. Files are read in tasks, and only as far as the last header
line. Paths may lie in any store that Arrow opens by its URI.

A stream writes down which files it has found before it reads them, in a log
folder of its own. That log decides what a micro-batch holds, so a restarted
query reads the same files again, and no file twice.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

LAST_HEADER = b"X-FileName:"
FILES_AT_ONCE = 1_000
"""Files that one task reads."""
CHUNK = 16_384
SCHEMA = "source_path string, content string, landed_at timestamp"
ARROW_SCHEMA = pa.schema([("source_path", pa.string()), ("content", pa.string()), ("landed_at", pa.timestamp("us", tz="UTC"))])


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    path = path.rstrip("/")
    if path.startswith("file:"):
        path = path.removeprefix("file:").replace("//", "", 1) if path.startswith("file://") else path.removeprefix("file:")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def list_files(root: str) -> list[tuple[str, int]]:
    """Path below ``root`` and modification time (microseconds) of every file, in order of path."""
    store, top = open_store(root)
    found = store.get_file_info(fs.FileSelector(top, recursive=True, allow_not_found=True))
    return sorted((info.path[len(top) + 1 :], (info.mtime_ns or 0) // 1000) for info in found if info.type == fs.FileType.File)


def read_header(store: fs.FileSystem, path: str) -> str:
    """The start of a file, through the line of the last header; all of a file without one."""
    data, looked = b"", 0
    with store.open_input_stream(path) as stream:
        while chunk := stream.read(CHUNK):
            data += chunk
            marker = data.find(LAST_HEADER, max(0, looked - len(LAST_HEADER)))
            if marker >= 0:
                ends = [end for end in (data.find(b"\r", marker), data.find(b"\n", marker)) if end >= 0]
                if ends:
                    data = data[: min(ends)]
                    break
            looked = len(data) if marker < 0 else marker
    return data.decode("utf-8", "replace")


@dataclass
class Files(InputPartition):
    """Some files of one task, with their modification times."""

    files: list[tuple[str, int]]


def _tasks(files: list[tuple[str, int]]) -> list[Files]:
    return [Files(files[i : i + FILES_AT_ONCE]) for i in range(0, len(files), FILES_AT_ONCE)]


def _read_files(root: str, files: list[tuple[str, int]]) -> Iterator[pa.RecordBatch]:
    store, top = open_store(root)
    for i in range(0, len(files), 100):
        paths, times = zip(*files[i : i + 100], strict=True)
        texts = [read_header(store, f"{top}/{path}") for path in paths]
        yield pa.RecordBatch.from_arrays([pa.array(paths), pa.array(texts, pa.string()), pa.array(times, pa.timestamp("us", tz="UTC"))], schema=ARROW_SCHEMA)


class FolderReader(DataSourceReader):
    def __init__(self, root: str):
        self.root = root

    def partitions(self) -> list[Files]:
        return _tasks(list_files(self.root)) or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        return _read_files(self.root, partition.files)


class FolderStreamReader(DataSourceStreamReader):
    """An offset is the number of log entries; each entry lists the files found at one time."""

    def __init__(self, root: str, log: str):
        self.root, self.log = root, log
        self.known: set[str] | None = None
        self.entries = 0

    def _entry(self, number: int) -> str:
        return f"{open_store(self.log)[1]}/{number:09d}.json"

    def _load(self, number: int) -> list[tuple[str, int]]:
        with open_store(self.log)[0].open_input_stream(self._entry(number)) as stream:
            return [tuple(file) for file in json.loads(stream.read())]

    def initialOffset(self) -> dict:
        return {"entries": 0}

    def latestOffset(self) -> dict:
        store, folder = open_store(self.log)
        if self.known is None:
            self.entries = sum(path.endswith(".json") for path, _ in list_files(self.log))
            self.known = {path for number in range(self.entries) for path, _ in self._load(number)}
        new = [file for file in list_files(self.root) if file[0] not in self.known]
        if new:
            store.create_dir(folder, recursive=True)
            entry = self._entry(self.entries)
            with store.open_output_stream(f"{entry}.part") as stream:
                stream.write(json.dumps(new).encode())
            store.move(f"{entry}.part", entry)
            self.entries += 1
            self.known.update(path for path, _ in new)
        return {"entries": self.entries}

    def partitions(self, start: dict, end: dict) -> list[Files]:
        return _tasks([file for number in range(start["entries"], end["entries"]) for file in self._load(number)])

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        return _read_files(self.root, partition.files)


class MessageFolder(DataSource):
    """Data source ``message_folder``: option ``path`` names the folder, and ``log`` the stream's log folder."""

    @classmethod
    def name(cls) -> str:
        return "message_folder"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> FolderReader:
        return FolderReader(self.options["path"])

    def streamReader(self, schema) -> FolderStreamReader:
        return FolderStreamReader(self.options["path"], self.options["log"])


def read_archive_tree(spark: SparkSession, root: str) -> DataFrame:
    """A directory tree of files in the archive layout: ``source_path, content, landed_at``.

    One row for each file at any depth, empty and hidden ones included.
    ``source_path`` is relative to ``root``, ``landed_at`` the modification
    time, and ``content`` the file through its last header line, which is all
    that the parsing rules read.
    """
    spark.dataSource.register(MessageFolder)
    return spark.read.format("message_folder").option("path", root).load()


def stream_message_files(spark: SparkSession, folder: str, log: str) -> DataFrame:
    """The same as a stream: every file once, as it appears in ``folder``.

    A name counts once. Files should be moved into the folder when they are
    complete. ``log`` is a folder for one query, kept as long as its checkpoint.
    """
    spark.dataSource.register(MessageFolder)
    return spark.readStream.format("message_folder").option("path", folder).option("log", log).load()
