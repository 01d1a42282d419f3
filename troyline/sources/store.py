"""Versioned tables on plain files, with atomic commits so that an interrupted write never corrupts them.

Spark can't overwrite a folder that it is reading, and a failed overwrite loses the existing data. Each write
therefore goes to a new folder, which becomes visible once its commit marker exists. Nothing is ever deleted, and
a table supports one writer at a time. An optional label, such as the run date, makes a write idempotent: a
restarted job that reuses the label gets the committed version back instead of writing again.
"""

import json
import re
import uuid
from collections.abc import Callable, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troyline.runtime import run_concurrently
from troyline.sources.tables import empty

_COMMIT_MARKER = "_FINISHED"
_METADATA_FILE = "_note.json"
_UNLABELLED = "unlabelled"


def fingerprint(*tables: DataFrame) -> str:
    """Return a content hash of a job's inputs for use in labels, independent of row order and file layout."""
    hashes = [
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        rows.select(
            F.xxhash64(
                F.lit(table_index), *rows.columns, *map(F.isnull, rows.columns)
            ).alias("hash")
        )
        for table_index, rows in enumerate(tables)
    ]
    hash_sum = (
        reduce(DataFrame.union, hashes)
        .agg(F.sum(F.col("hash").cast("decimal(38, 0)")))
        .first()[0]
    )
    return f"{int(hash_sum or 0) % 2**64:016x}"


class Version(NamedTuple):
    """A committed table version."""

    number: int
    label: str
    folder: str


@dataclass(frozen=True)
class StoredTable:
    """A versioned table at ``path``. If ``schema`` is omitted, it is inferred from the files.

    Use ``replace`` and ``read`` for full snapshots, or ``append`` and ``read_all`` for an append-only log.
    """

    spark: SparkSession
    path: str
    schema: str | None = None

    def versions(self) -> list[Version]:
        """List the committed versions, oldest first."""
        fs, pattern = self._locate(f"{self.path}/*/{_COMMIT_MARKER}")
        versions = []
        for marker in fs.globStatus(pattern) or []:
            name = marker.getPath().getParent().getName()
            number, label, _ = name.split(".")
            versions.append(Version(int(number), label, f"{self.path}/{name}"))
        return sorted(versions)

    def latest(self, label: str | None = None) -> Version | None:
        """Return the latest committed version, optionally filtered by ``label``, or None if there is none."""
        return max(
            (version for version in self.versions() if label in (None, version.label)),
            default=None,
        )

    def write_with(
        self, writer: Callable[[str], None], label: str | None = None
    ) -> Version:
        """Call ``writer`` on a new version folder and commit it, or return the existing version for ``label``."""
        if label is not None and not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"a label holds only letters, digits, '_' and '-', not {label!r}"
            )
        versions = self.versions()
        for version in versions:
            if version.label == label:
                return version
        number = versions[-1].number + 1 if versions else 1
        label = label or _UNLABELLED
        folder = f"{self.path}/{number:08d}.{label}.{uuid.uuid4().hex[:8]}"
        writer(folder)
        fs, marker_path = self._locate(f"{folder}/{_COMMIT_MARKER}")
        fs.create(marker_path, False).close()
        return Version(number, label, folder)

    def append(self, rows: DataFrame, label: str | None = None) -> Version:
        """Write ``rows`` to a new version as Parquet."""
        return self.write_with(rows.write.parquet, label)

    def replace(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Replace the table's contents with ``rows`` and read them back from storage."""
        version = self.append(rows, label)
        return self.spark.read.schema(self.schema or rows.schema).parquet(
            version.folder
        )

    def read(self, label: str | None = None) -> DataFrame:
        """Read the latest version, or the version with ``label``."""
        version = self.latest(label)
        if version is None:
            raise FileNotFoundError(
                f"{self.path} has no finished write"
                + (f" labelled {label}" if label else "")
            )
        return self.read_versions([version])

    def read_all(self) -> DataFrame:
        """Read the union of all committed versions."""
        return self.read_versions(self.versions())

    def read_versions(self, versions: Sequence[Version]) -> DataFrame:
        """Read the union of ``versions``. An empty sequence requires an explicit schema."""
        folders = [version.folder for version in versions]
        if self.schema is None:
            return self.spark.read.parquet(*folders)
        return (
            self.spark.read.schema(self.schema).parquet(*folders)
            if folders
            else empty(self.spark, self.schema)
        )

    def subfolders(self, folder: str) -> list[str]:
        """List the names of the immediate subfolders of ``folder``."""
        fs, hadoop_path = self._locate(folder)
        return [
            status.getPath().getName()
            for status in fs.listStatus(hadoop_path)
            if status.isDirectory()
        ]

    def mounted_path(self, folder: str) -> str | None:
        """Return the OS path of ``folder``, or None if it is only accessible through Hadoop."""
        fs, hadoop_path = self._locate(folder)
        uri = fs.makeQualified(hadoop_path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def write_note(self, folder: str, metadata: Any) -> None:
        """Write a small JSON metadata file to an uncommitted version folder."""
        fs, metadata_path = self._locate(f"{folder}/{_METADATA_FILE}")
        with closing(fs.create(metadata_path, False)) as stream:
            stream.write(json.dumps(metadata).encode())

    def read_note(self, version: Version) -> Any:
        """Read the metadata that ``write_note`` stored for a committed version."""
        fs, metadata_path = self._locate(f"{version.folder}/{_METADATA_FILE}")
        with closing(fs.open(metadata_path)) as stream:
            return json.loads(stream.readAllBytes())

    def _locate(self, path: str) -> tuple:
        """Resolve ``path`` to a Hadoop FileSystem and Path, to support any URI that Spark can read."""
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )


@dataclass(frozen=True)
class Store:
    """A storage root under which jobs store their tables."""

    spark: SparkSession
    root: str

    def table(self, name: str, schema: str | None = None) -> StoredTable:
        """Return a handle to the table ``name``, which may not exist yet."""
        return StoredTable(self.spark, f"{self.root}/{name}", schema)

    def save(self, name: str, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Replace the table ``name`` with ``rows`` and read them back from storage."""
        return self.table(name).replace(rows, label)

    def save_all(
        self, label: str | None = None, **tables: DataFrame
    ) -> list[DataFrame]:
        """Save several tables concurrently."""
        return run_concurrently(
            self.spark,
            *[partial(self.save, name, rows, label) for name, rows in tables.items()],
        )

    def area(self, name: str) -> "Store":
        """Return a nested store rooted at the subfolder ``name``."""
        return Store(self.spark, f"{self.root}/{name}")
