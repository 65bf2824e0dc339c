"""Versioned outputs, updated by publishing a new version rather than modifying files in place.

A writer populates a new folder and then creates its commit marker. Readers see only committed
folders, so an interrupted job has no visible effect and needs no cleanup before a retry. No atomic
rename is required, so this also works on object stores. Each path supports one writer at a time.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.sources import files

MARKER_FOLDER = "_published"
FULL = "full"
DELTA = "delta"

# The version number of a scanned row, parsed from its source folder name.
ROW_VERSION_EXPR = (
    "bigint(split_part(split_part(_metadata.file_path, '/', -2), '-', 1))"
)


@dataclass(frozen=True)
class Version:
    """A published folder holding either a FULL snapshot or a DELTA on top of earlier versions."""

    number: int
    kind: str
    folder: str


@dataclass(frozen=True)
class VersionedFolder:
    """A path that holds numbered, immutable versions."""

    spark: SparkSession
    path: str

    def _parse(self, name: str) -> Version:
        number, kind, _ = name.split("-")
        return Version(int(number), kind, f"{self.path}/{name}")

    def published(self) -> list[Version]:
        """Return the published versions, oldest first."""
        marker_names = files.list_names(self.spark, f"{self.path}/{MARKER_FOLDER}")
        return sorted(
            map(self._parse, marker_names), key=lambda version: version.number
        )

    def in_force(self, through: int | None = None) -> list[Version]:
        """Return the latest snapshot and subsequent deltas, optionally as of version `through`."""
        versions = []
        for version in self.published():
            if through is not None and version.number > through:
                break
            if version.kind == FULL:
                versions.clear()
            versions.append(version)
        return versions

    def latest(self) -> Version | None:
        """Return the latest published version, if any."""
        return next(reversed(self.published()), None)

    def current_folder(self) -> str:
        """Return the latest published folder, or raise `FileNotFoundError` if there is none."""
        if latest := self.latest():
            return latest.folder
        raise FileNotFoundError(f"nothing has been published in {self.path}")

    def find(self, number: int) -> Version | None:
        """Return the published version with the given number, if any."""
        return next(
            (version for version in self.published() if version.number == number), None
        )

    def next_number(self) -> int:
        """Return the next version number, starting at 1."""
        latest = self.latest()
        return latest.number + 1 if latest else 1

    @contextmanager
    def publish(self, number: int | None = None, kind: str = FULL) -> Iterator[str]:
        """Yield a new output folder, and publish it if the block exits without an error."""
        latest = self.latest()
        if number is None:
            number = latest.number + 1 if latest else 1
        elif latest and number <= latest.number:
            raise ValueError(
                f"{self.path} is already at version {latest.number}, not {number}"
            )
        name = f"{number:06d}-{kind}-{uuid.uuid4().hex[:8]}"
        yield f"{self.path}/{name}"
        files.write_text(self.spark, f"{self.path}/{MARKER_FOLDER}/{name}", "")


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at `path` with `df`, and return a DataFrame backed by the saved files."""
    spark = df.sparkSession
    with VersionedFolder(spark, path).publish() as folder:
        files.write_parquet(df, folder)
    return spark.read.schema(df.schema).parquet(folder)


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version written to `path` by `save_table`."""
    return spark.read.parquet(VersionedFolder(spark, path).current_folder())
