"""Stage tables that let a job resume after an interruption.

Stage `x` is stored at `<output>/x`, where `publishing` moves it once it is complete. A later run
reuses it, or restores an earlier version, if it was built from the same inputs and settings.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bondsieve import __version__
from bondsieve.functions.frames import aggregate_by
from bondsieve.session import get_shuffle_partitions
from bondsieve.storage.buckets import BucketSpec
from bondsieve.storage.files import Folder
from bondsieve.storage.publishing import Publication
from bondsieve.storage.scratch import materialize, observe_metrics

log = logging.getLogger(__name__)

# Standard CSV that preserves whitespace in padded codes. Null is an empty field and '' is "".
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass
class JobReport:
    """A job's metrics, the paths of its stages, and the names of the stages it reused."""

    figures: dict[str, Any] = field(default_factory=dict)
    paths: dict[str, str] = field(default_factory=dict)
    reused: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class JobResult:
    """A job's final table, read back from storage, and its report."""

    table: DataFrame
    report: JobReport


class ScratchStages:
    """Temporary stages that report their row counts and last only for the current run."""

    def __init__(self, spark: SparkSession, report: JobReport | None = None) -> None:
        self.spark = spark
        self.report = report or JobReport()

    def note(self, **figures: Any) -> None:
        """Log metrics and add them to the report."""
        for name, value in figures.items():
            log.info("%s: %s", name, value)
        self.report.figures.update(figures)

    def table(
        self,
        name: str,
        build_fn: Callable[[], DataFrame],
        *,
        drop: Sequence[str] = (),
        **figures: str,
    ) -> DataFrame:
        """Materialize stage `name` and report its row count under that name.

        The SQL aggregates in `figures` are also reported. List columns used only by them in `drop`.
        """
        materialized = materialize(build_fn(), **figures)
        self.note(**{name: materialized.rows}, **materialized.figures)
        return materialized.frame.drop(*drop)


class PersistedStages(ScratchStages):
    """Stages persisted under an output directory, each with the metrics reported so far."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        basis: str = "",
        report: JobReport | None = None,
    ) -> None:
        super().__init__(spark, report)
        self._folder = Folder(spark, output_dir)
        self.basis = basis

    def given(self, *input_paths: str, **settings: Any) -> PersistedStages:
        """Return downstream stages whose fingerprint also covers these input files and settings."""
        dependencies = [
            __version__,
            self.basis,
            settings,
            _fingerprint_files(self.spark, input_paths),
        ]
        fingerprint = hashlib.sha256(
            json.dumps(dependencies, sort_keys=True).encode()
        ).hexdigest()
        return PersistedStages(self.spark, self._folder.path, fingerprint, self.report)

    def table(
        self,
        name: str,
        build_fn: Callable[[], DataFrame],
        *,
        drop: Sequence[str] = (),
        **figures: str,
    ) -> DataFrame:
        """Return Parquet stage `name`, calling `build_fn` only if no reusable version exists."""

        def write_stage(path: str) -> dict[str, Any]:
            observed_df, observation = observe_metrics(build_fn(), **figures)
            df = observed_df.drop(*drop)
            df.write.parquet(path)
            metrics = observation.get
            self.note(**{name: metrics.pop("rows")}, **metrics)
            return {"schema": df.schema.jsonValue()}

        schema = StructType.fromJson(self._ensure(name, write_stage)["schema"])
        return self.spark.read.schema(schema).parquet(self.report.paths[name])

    def bucketed(
        self,
        name: str,
        build_fn: Callable[[], DataFrame],
        bucket_key: str,
        sort_columns: Sequence[str],
    ) -> DataFrame:
        """Return stage `name` bucketed and sorted, so grouping by `bucket_key` needs no shuffle."""

        def write_stage(path: str) -> dict[str, Any]:
            df = build_fn()
            num_buckets = get_shuffle_partitions(self.spark)
            BucketSpec(num_buckets, bucket_key, sort_columns).write(df, path)
            return {"schema": df.schema.jsonValue(), "buckets": num_buckets}

        metadata = self._ensure(name, write_stage)
        schema = StructType.fromJson(metadata["schema"])
        path = self.report.paths[name]
        return BucketSpec(metadata["buckets"], bucket_key, sort_columns).read(
            self.spark, path, schema
        )

    def export(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Write the directory of output `name` with `write_fn`, unless a reusable version exists."""
        self._ensure(name, write_fn)

    def result(self, table: DataFrame) -> JobResult:
        return JobResult(table, self.report)

    def _ensure(
        self, name: str, write_fn: Callable[[str], dict[str, Any] | None]
    ) -> dict[str, Any]:
        """Reuse an intact stage with this fingerprint or write a new one; return its metadata."""
        publication = Publication.resumed(self.spark, self._folder.path, name)
        publication.require_own([name])
        for version in publication.editions():
            if version.facts["basis"] == self.basis and not publication.damaged(
                version
            ):
                publication.restore(version)
                self.report.figures.update(version.facts["figures"])
                if name not in self.report.paths:
                    log.info("reusing %s", self._folder.path_of(name))
                    self.report.reused.append(name)
                break
        else:
            write_metadata = write_fn(publication.draft.path_of(name)) or {}
            metadata = {
                "basis": self.basis,
                "figures": dict(self.report.figures),
                **write_metadata,
            }
            publication.publish(metadata, [name])
        self.report.paths[name] = self._folder.path_of(name)
        return publication.current.facts


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files, each with a header."""
    df.write.options(**CSV_OPTIONS).csv(path)


def write_partitioned_csv(
    df: DataFrame, path: str, partition_column: str, values: Sequence[str]
) -> None:
    """Write partitioned CSV in one pass, with a header-only file for each value without rows."""
    df.write.options(**CSV_OPTIONS).partitionBy(partition_column).csv(path)
    folder = Folder(df.sparkSession, path)
    header = ",".join(name for name in df.columns if name != partition_column)
    for missing_partition in {f"{partition_column}={value}" for value in values} - set(
        folder.entries()
    ):
        folder.write_text(f"{missing_partition}/part-00000.csv", header + "\n")


def _fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> list[int]:
    """Fingerprint `paths` to detect added, removed or rewritten files. Reads only file metadata."""
    if not paths:
        return []
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(list(paths))
    )
    digest = "bit_xor(xxhash64(path, length, modificationTime))"
    return list(aggregate_by(files_df, [], files="count(*)", digest=digest).first())
