"""Small-file I/O and directory listings on any file system that Spark can access."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession

from cohortwise.errors import ConcurrentWriteError


class Storage:
    """Hadoop file system wrapper for ``location``. It never overwrites or deletes files."""

    def __init__(self, spark: SparkSession, location: str):
        context = spark.sparkContext
        self._path = getattr(context._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(str(location)).getFileSystem(
            context._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI, so the path resolves the same way on every node."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def holds(self, directory: str, qualified_path: str) -> bool:
        """Return whether a path is ``directory`` itself or is under it."""
        root = self._system.makeQualified(self._path(directory)).toString().rstrip("/")
        return f"{qualified_path}/".startswith(f"{root}/")

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.isDirectory(self._path(path))

    def has_files(self, directory: str) -> bool:
        """Return whether a small directory exists and contains more than markers and checksums."""
        entries = (
            self._system.listStatus(self._path(directory))
            if self.exists(directory)
            else ()
        )
        return any(
            not entry.getPath().getName().startswith(("_", ".")) for entry in entries
        )

    def hidden_files(self, path: str) -> list[str]:
        """Return the URIs of the files at or under ``path`` that Spark's readers skip as hidden."""
        if not self.is_folder(path):
            return (
                [self.qualified(path)] if self._path(path).getName()[0] in "_." else []
            )
        uris = set()
        pattern = re.sub(r"([\\*?\[\]{}])", r"\\\1", path.rstrip("/"))
        while len(self._system.globStatus(self._path(f"{pattern}/*")) or ()):
            for hidden_entry in self._system.globStatus(self._path(f"{pattern}/[_.]*")):
                files = self._system.listFiles(hidden_entry.getPath(), True)
                while files.hasNext():
                    uris.add(files.next().getPath().toUri().toASCIIString())
            pattern += "/*"
        return sorted(uris)

    def read_json(self, path: str) -> Any:
        stream = self._system.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, path: str, content: Any) -> None:
        """Create a JSON file atomically by writing a temporary file and renaming it."""
        text = json.dumps(content, indent=2, ensure_ascii=False, allow_nan=False)
        directory, name = path.rsplit("/", 1)
        temp_path = self._path(f"{directory}/_{name}.{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise ConcurrentWriteError(
                f"Another run has written {path} in the meantime."
            )
