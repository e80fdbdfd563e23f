"""File utilities built on the Hadoop FileSystem API, so that they work on any file system Spark can write to."""

from __future__ import annotations

import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def file_name(value: object) -> str:
    """Convert ``value`` to a file name component: its string form if short and safe, otherwise its SHA-256 digest."""
    text = str(value)
    is_safe = re.fullmatch(r"[A-Za-z0-9][\w-]{0,99}", text, re.ASCII)
    return text if is_safe else hashlib.sha256(text.encode()).hexdigest()


class FileSystemClient:
    """Client for listing, reading and creating files. It never overwrites or deletes a caller-supplied path."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path_class = self._class("org.apache.hadoop.fs.Path")

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def require(self, path: str) -> None:
        if not self.exists(path):
            raise FileNotFoundError(f"Input not found: {path}")

    def absolute(self, path: str) -> str:
        """Return the normalized, fully qualified form of ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def matching(self, directory: str, pattern: str) -> list[str]:
        """List glob matches under ``directory`` in descending order. Paths are fetched from the JVM in one call."""
        fs, hadoop_path = self._locate(f"{escape_glob(directory)}/{pattern}")
        statuses = fs.globStatus(hadoop_path)
        if not statuses:
            return []
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        path_strings = (
            self._class("scala.collection.immutable.ArraySeq")
            .unsafeWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )
        depth = pattern.count("/") + 1
        return sorted(
            ("/".join([directory, *path.split("/")[-depth:]]) for path in path_strings),
            reverse=True,
        )

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        with self.drafting(path) as staging_path:
            fs, hadoop_path = self._locate(staging_path)
            stream = fs.create(hadoop_path)
            try:
                stream.write(bytearray(text.encode()))
            finally:
                stream.close()

    @contextmanager
    def drafting(self, path: str) -> Iterator[str]:
        """Yield a hidden staging path and rename it to ``path`` on success, so readers never see a partial write."""
        staging_path = posixpath.join(
            posixpath.dirname(path), f"_{uuid.uuid4().hex}.draft"
        )
        yield staging_path
        fs, hadoop_path = self._locate(path)
        if fs.exists(hadoop_path) or not fs.rename(
            self._path_class(staging_path), hadoop_path
        ):
            raise FileExistsError(f"Another writer has already made {path}")

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a randomly named directory under ``parent`` and delete only that directory on exit."""
        temp_dir = f"{parent}/work-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(temp_dir)
        fs.mkdirs(hadoop_path)
        try:
            yield temp_dir
        finally:
            fs.delete(hadoop_path, True)

    def _class(self, name: str):
        return getattr(self._jvm, name)

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path
