"""Load text files into typed Parquet extracts and keep them in sync with their delivery.

Each extract `x` has an `x_rejects` table with the rejected lines, their file and the reason.
The `x_unparsed` metric counts, per column, the newly loaded non-empty values that parsed to null.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit

from bondsieve import __version__, schemas
from bondsieve.functions.concurrency import run_concurrently
from bondsieve.functions.frames import with_columns, aggregate_by, union_all
from bondsieve.schemas import Schema
from bondsieve.sources import delivery
from bondsieve.sources.delimited import SOURCE_COLUMNS, LoadResult, get_raw_text_columns
from bondsieve.sources.delivery import DEFAULT_MAX_YEAR, FILE_DATE, FOLDER_YEAR, Loader
from bondsieve.sources.tables import read_table
from bondsieve.storage.files import Folder
from bondsieve.storage.scratch import observe_metrics
from bondsieve.storage.stages import JobResult, PersistedStages
from bondsieve.storage.yearly import YEAR, Year, YearlyExtract

log = logging.getLogger(__name__)

YEARLY_SCHEMAS: dict[str, Schema] = {
    "pre_extract": schemas.ACADEMIC_PRE,
    "post_extract": schemas.ACADEMIC_POST,
    "bond_names": {"file_date": "date", **schemas.BOND_NAMES},
}


def refresh_delivery(
    spark: SparkSession,
    delivery_dir: str,
    output_dir: str,
    max_year: int = DEFAULT_MAX_YEAR,
    label: str = "",
) -> JobResult:
    """Sync the stored era extracts and bond names with an academic delivery.

    Only years in which a file was added, replaced or removed are read and rewritten. The
    `x_reloaded` metric lists these years, and `x_dropped` lists those with no files left.

    The result summarises the stored data per `extract` and `file_year`: row count, distinct bonds,
    positive volume, and `loaded_in`, the `label` of the refresh that last wrote the year.
    """
    extracts = Extracts(spark, delivery_dir, output_dir, max_year, label=label)
    run_concurrently(
        spark, [extracts.academic_pre, extracts.academic_post, extracts.bond_names]
    )
    summaries = (
        _summarise_extract(load_stored_extract(spark, output_dir, name))
        for name in YEARLY_SCHEMAS
    )
    return extracts.stages.result(union_all(summaries))


def load_stored_extract(
    spark: SparkSession, output_dir: str, name: str
) -> YearlyExtract:
    """Open the stored `pre_extract`, `post_extract` or `bond_names` without its delivery."""
    return YearlyExtract(spark, output_dir, name, YEARLY_SCHEMAS[name])


def read_input(
    stages: PersistedStages,
    name: str,
    path: str,
    schema: Schema,
    csv_schema: Schema | None = None,
) -> DataFrame:
    """Read and validate a job input. A `.csv` or `.csv.gz` path is first loaded as stage `name`.

    CSV input is parsed with `csv_schema` if given, otherwise with `schema`.
    """
    if not delivery.is_csv(path):
        return read_table(stages.spark, path, schema)
    schema = csv_schema or schema
    return _load_extract(
        stages, name, schema, partial(delivery.read_csv, stages.spark, path, schema)
    )


def filter_filed_before(reports: DataFrame, cutoff_date: int | None) -> DataFrame:
    """Return the reports filed before `cutoff_date` (yyyymmdd), or all reports if it is None."""
    return (
        reports
        if cutoff_date is None
        else reports.filter(col("trd_rpt_dt") < cutoff_date)
    )


class Extracts:
    """The extracts of one delivery, each refreshed on access."""

    def __init__(
        self,
        spark: SparkSession,
        delivery_dir: str,
        output_dir: str,
        max_year: int = DEFAULT_MAX_YEAR,
        clock_times: bool = False,
        label: str = "",
    ) -> None:
        self._listing = delivery.list_files(spark, delivery_dir)
        self._signatures = delivery.signatures(
            self._listing, delivery.all_loaders(max_year)
        )
        settings = {"files": self._signatures, "clock_times": clock_times}
        self.stages = PersistedStages(spark, output_dir).given(**settings)
        self._delivery_dir = delivery_dir
        self._output = Folder(spark, output_dir)
        self._max_year = max_year
        self._clock_times = clock_times
        self._label = label

    def academic_pre(self) -> DataFrame:
        return self._refresh("pre_extract", delivery.academic_pre_loader()).drop(YEAR)

    def academic_post(self) -> DataFrame:
        loader = delivery.academic_post_loader(self._max_year)
        return self._refresh("post_extract", loader).drop(YEAR)

    def bond_names(self) -> DataFrame:
        """Return the rows of the bond files, with `file_year` and `file_date`."""
        loader = delivery.bond_names_loader(self._max_year)
        return self._refresh("bond_names", loader, file_date=FILE_DATE)

    def enhanced(self) -> DataFrame:
        """Return the enhanced reports. They are not delivered by year, so any change reloads all."""
        loader = delivery.enhanced_loader(self._clock_times)
        delivery.require_readable(self.stages.spark, self._delivery_dir, loader)
        read = partial(loader.read, self._listing)
        return _load_extract(self.stages, "enhanced_extract", loader.layout, read)

    def _refresh(
        self, name: str, loader: Loader, /, **metadata_exprs: str
    ) -> DataFrame:
        """Reload changed years, adding `metadata_exprs` as columns, and return the full extract."""
        stages = self.stages
        delivery.require_readable(stages.spark, self._delivery_dir, loader)
        source_signatures = self._signatures[loader.name]
        expected = {
            year: f"{__version__}:{signature}"
            for year, signature in source_signatures.items()
        }
        stored = load_stored_extract(stages.spark, self._output.path, name)
        stale = stored.outdated(expected)
        dropped = sorted(stored.years.keys() - expected.keys())
        counts = None
        if stale:
            loaded = loader.read(self._listing.filter(col("folder").isin(stale)))
            enriched = with_columns(
                loaded.parsed, **{YEAR: FOLDER_YEAR}, **metadata_exprs
            )
            rows, row_metrics = observe_metrics(
                enriched, unparsed=_unparsed_counts_sql(loader.layout)
            )
            rejects, reject_metrics = observe_metrics(
                with_columns(loaded.rejects, **{YEAR: FOLDER_YEAR})
            )
            years = {
                year: Year(expected[year], loaded.further.get(year, {}), self._label)
                for year in stale
            }
            typed = rows.drop(*SOURCE_COLUMNS, *loaded.texts.values())
            stored.rewrite(years, typed, rejects, dropped=dropped)
            stages.note(**{f"{name}_unparsed": row_metrics.get["unparsed"]})
            _warn_of_unparsed(stages, name)
            if len(stale) == len(expected):
                counts = row_metrics.get["rows"], reject_metrics.get["rows"]
        elif dropped:
            stored.rewrite({}, dropped=dropped)
        elif name not in stages.report.paths:
            stages.report.reused.append(name)

        # Counting a Parquet table reads only its footers, not the column data.
        counts = counts or (stored.rows().count(), stored.rejects().count())
        extra_columns = {
            year: metadata.further
            for year, metadata in stored.years.items()
            if metadata.further
        }
        changes = {
            "further_columns": extra_columns,
            "reloaded": stale,
            "dropped": dropped,
        }
        stages.note(**dict(zip(stored.tables, counts, strict=True)))
        stages.note(**{f"{name}_{metric}": value for metric, value in changes.items()})
        stages.report.paths.update(
            {table: self._output.path_of(table) for table in stored.tables}
        )
        return stored.rows()


def _load_extract(
    stages: PersistedStages, name: str, schema: Schema, read: Callable[[], LoadResult]
) -> DataFrame:
    cached_read = cache(read)
    stages.table(f"{name}_rejects", lambda: cached_read().rejects)
    helper_columns = [*SOURCE_COLUMNS, *get_raw_text_columns(schema).values()]
    metric_exprs = {f"{name}_unparsed": _unparsed_counts_sql(schema)}
    rows = stages.table(
        name, lambda: cached_read().parsed, drop=helper_columns, **metric_exprs
    )
    _warn_of_unparsed(stages, name)
    return rows


def _unparsed_counts_sql(schema: Schema) -> str:
    counts = ", ".join(
        f"nullif(count_if({raw_column} != '' AND {column} IS NULL), 0) AS {column}"
        for column, raw_column in get_raw_text_columns(schema).items()
    )
    return f"to_json(struct({counts}), map('ignoreNullFields', 'true'))"


def _warn_of_unparsed(stages: PersistedStages, name: str) -> None:
    for column, count in json.loads(stages.report.figures[f"{name}_unparsed"]).items():
        log.warning(
            "%s: %d values of %s did not parse and are null", name, count, column
        )


def _summarise_extract(extract: YearlyExtract) -> DataFrame:
    rows = extract.rows()
    volume = "entrd_vol_qt" if ("entrd_vol_qt", "double") in rows.dtypes else "0D"
    labels = (
        lit(part)
        for name, year in extract.years.items()
        for part in (int(name), year.loaded_in)
    )
    return aggregate_by(
        rows,
        [f"'{extract.tables[0]}' AS extract", YEAR],
        row_count="count(*)",
        bonds="count(DISTINCT nullif(cusip_id, ''))",
        volume=f"sum(greatest({volume}, 0))",
    ).withColumn("loaded_in", create_map(*labels).cast("map<int, string>")[col(YEAR)])
