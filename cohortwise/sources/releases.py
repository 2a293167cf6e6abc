"""Atomic publishing of a job's outputs.

A run writes its files to a new directory, ``<root>/<number>-<token>/``, and then creates
``<root>/manifest-<number>.json``. Readers use the highest-numbered manifest, so a rerun replaces
all outputs atomically, an interrupted run has no visible effect, and no existing file is modified.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from cohortwise import __version__
from cohortwise.errors import DataLoadError
from cohortwise.storage import Storage
from cohortwise.workspace import concurrently

# Reader and writer options that let values round-trip unchanged.
FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "nullValue": "NA",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {"ignoreNullFields": "false"},
    "parquet": {},
}


def _manifest_path(root: str, number: int) -> str:
    return f"{root}/manifest-{number:06d}.json"


def _read_output(
    spark: SparkSession, paths: list[str], output: Mapping[str, Any]
) -> DataFrame:
    reader = spark.read.format(output["format"]).schema(output["schema"])
    return reader.options(**FORMAT_OPTIONS[output["format"]]).load(paths)


def _find_latest_release_number(storage: Storage, root: str) -> int:
    """Return the latest release number, or 0 if there is none.

    Manifests are numbered consecutively, so an exponential search avoids a directory listing.
    """
    latest, step = 0, 1
    while step:
        if storage.exists(_manifest_path(root, latest + step)):
            latest, step = latest + step, step * 2
        else:
            step //= 2
    return latest


@dataclass(frozen=True)
class Release:
    """A published set of outputs, described by its manifest."""

    spark: SparkSession
    root: str
    manifest: dict[str, Any]

    @classmethod
    def find(cls, spark: SparkSession, root: str) -> Release | None:
        """Return the latest release in ``root``, or ``None`` if there is none."""
        storage = Storage(spark, root)
        number = _find_latest_release_number(storage, root)
        if not number:
            return None
        path = _manifest_path(root, number)
        try:
            manifest = storage.read_json(path)
        except (ValueError, Py4JJavaError) as error:
            raise DataLoadError(f"The manifest {path} is unreadable.") from error
        if (
            not isinstance(manifest, dict)
            or not {"job", "release", "outputs"} <= manifest.keys()
        ):
            raise DataLoadError(f"The manifest {path} does not describe a release.")
        return cls(spark, root, manifest)

    @classmethod
    def open(cls, spark: SparkSession, root: str, job: str) -> Release:
        """Return the latest release in ``root``, or raise an error naming the job to run."""
        try:
            release = cls.find(spark, root)
        except DataLoadError as error:
            raise DataLoadError(f"{error} Run {job} again.") from error
        if release is None:
            raise DataLoadError(
                f"Nothing has been published in {root}. Run {job} first."
            )
        return release

    @property
    def outputs(self) -> dict[str, dict]:
        return self.manifest["outputs"]

    def has(self, name: str) -> bool:
        """Return whether the manifest lists this output and all its paths exist."""
        storage = Storage(self.spark, self.root)
        return name in self.outputs and all(
            storage.exists(f"{self.root}/{path}")
            for path in self.outputs[name]["paths"]
        )

    def paths(self, name: str) -> list[str]:
        if not self.has(name):
            raise DataLoadError(
                f"The output {name!r} is absent from {self.root}. Run {self.manifest['job']} again."
            )
        return [f"{self.root}/{path}" for path in self.outputs[name]["paths"]]

    def table(self, name: str) -> DataFrame:
        """Read a table using the schema it was written with."""
        return _read_output(self.spark, self.paths(name), self.outputs[name])

    def document(self, name: str) -> Any:
        return Storage(self.spark, self.root).read_json(self.paths(name)[0])


class Draft:
    """A staged release in ``root``. Its outputs are not visible to readers until `publish`.

    A draft that ``extends`` a release inherits that release's outputs, and fails to publish if
    a newer release has been published in the meantime.
    """

    def __init__(
        self, spark: SparkSession, root: str, job: str, extends: Release | None = None
    ):
        self.spark, self.root, self.job = spark, root, job
        self._storage = Storage(spark, root)
        previous = (
            extends.manifest["release"]
            if extends
            else _find_latest_release_number(self._storage, root)
        )
        self.number = previous + 1
        self._folder = f"{self.number:06d}-{uuid.uuid4().hex[:8]}"
        self._outputs: dict[str, dict] = dict(extends.outputs) if extends else {}

    def reserve(self, name: str, file_format: str, **details: Any) -> str:
        """Register an output in the manifest and return the path to write it to."""
        path = f"{self._folder}/{name}"
        self._outputs[name] = {"format": file_format, "paths": [path], **details}
        return f"{self.root}/{path}"

    def write(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Write a table as ``parquet``, ``csv`` or ``json``, and return it as stored."""
        schema = ", ".join(f"`{column}` {dtype}" for column, dtype in df.dtypes)
        path = self.reserve(name, file_format, schema=schema)
        df.write.format(file_format).options(**FORMAT_OPTIONS[file_format]).save(path)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        """Read a staged table the same way it will be read once published."""
        output = self._outputs[name]
        return _read_output(
            self.spark, [f"{self.root}/{path}" for path in output["paths"]], output
        )

    def write_all(
        self,
        tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
        file_format: str = "parquet",
    ) -> None:
        """Build and write tables concurrently. Names ending in ``.json`` are written as JSON."""

        def write_table(name: str) -> None:
            table = tables[name]
            df = table if isinstance(table, DataFrame) else table()
            self.write(name, df, "json" if name.endswith(".json") else file_format)

        concurrently(self.spark, {name: partial(write_table, name) for name in tables})

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a Parquet table of the extended release and return the new rows."""
        existing_paths = self._outputs.get(name, {}).get("paths", [])
        appended_df = self.write(name, df)
        self._outputs[name]["paths"][:0] = existing_paths
        return appended_df

    def write_document(self, name: str, content: Any) -> None:
        self._storage.write_json(self.reserve(name, "document"), content)

    def publish(self, **details: Any) -> Release:
        manifest = {
            **details,
            "job": self.job,
            "release": self.number,
            "published_at": datetime.now(timezone.utc).isoformat(timespec="seconds"),
            "versions": {"cohortwise": __version__, "spark": self.spark.version},
            "outputs": dict(sorted(self._outputs.items())),
        }
        path = _manifest_path(self.root, self.number)
        self._storage.write_json(path, manifest)
        return Release(self.spark, self.root, self._storage.read_json(path))
