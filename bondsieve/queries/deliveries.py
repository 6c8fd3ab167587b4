"""Loading and checking an archived delivery of text files, and the bond names that it holds."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bondsieve import schemas
from bondsieve.analytics import grades, names, quality, yields
from bondsieve.functions.concurrency import run_concurrently
from bondsieve.functions.frames import union_all
from bondsieve.operators.daily import daily_prices, filter_regular_trades
from bondsieve.operators.prices import filter_prices
from bondsieve.plans import academic, curves, enhanced, export
from bondsieve.plans.loading import Extracts
from bondsieve.sources import archive, delivery
from bondsieve.sources.tables import Tables
from bondsieve.storage.scratch import create_scratch_dir
from bondsieve.storage.stages import PersistedStages


def academic_pre_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the daily academic trade files from before the rule change as one typed extract."""
    extracts = _build_extracts(Tables(spark, data_dir), delivery.academic_pre_loader())
    return extracts.academic_pre().selectExpr(*schemas.ACADEMIC_PRE)


def academic_post_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the daily academic trade files from the rule change on as one typed extract."""
    extracts = _build_extracts(Tables(spark, data_dir), delivery.academic_post_loader())
    return extracts.academic_post().selectExpr(*schemas.ACADEMIC_POST)


def bond_names_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the bond files' rows, dated by their file names and saved per year."""
    extracts = _build_extracts(Tables(spark, data_dir), delivery.bond_names_loader())
    return extracts.bond_names().selectExpr(
        "file_year", "file_date", *schemas.BOND_NAMES
    )


def enhanced_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the enhanced feed's comma-separated extract as a typed report table."""
    extracts = _build_extracts(Tables(spark, data_dir), delivery.enhanced_loader())
    return extracts.enhanced().selectExpr(*schemas.ENHANCED_REPORTS)


def academic_files_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: from the delivered academic files to the eight bond-day samples."""
    tables = Tables(spark, data_dir)
    inputs = _unpack_delivery(tables, delivery.academic_loaders()), tables.path(
        "market_holidays"
    )
    return academic.build_from_delivery(
        spark, *inputs, create_scratch_dir(spark, "academic")
    ).table


def build_daily_prices_from_enhanced_files(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Job: from the enhanced feed's delivered CSV extract to its bond-day table."""
    tables = Tables(spark, data_dir)
    inputs = _unpack_delivery(tables, [delivery.enhanced_loader()]), tables.path(
        "market_holidays"
    )
    return enhanced.build_from_delivery(
        spark, *inputs, create_scratch_dir(spark, "enhanced")
    ).table


def delivery_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: write both era extracts and the yearly bond names as CSV, and account for them."""
    delivery_dir = _unpack_delivery(
        Tables(spark, data_dir), delivery.academic_loaders()
    )
    return export.export_delivery(
        spark, delivery_dir, create_scratch_dir(spark, "export")
    ).table


def unparsed_field_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loader and column: how many delivered values turn null because they don't parse."""
    loaders = delivery.all_loaders()
    listing = delivery.list_files(
        spark, _unpack_delivery(Tables(spark, data_dir), loaders)
    )
    loads = run_concurrently(
        spark, [partial(loader.read, listing) for loader in loaders]
    )
    return quality.profile_unparsed_values(
        {loader.name: loaded for loader, loaded in zip(loaders, loads, strict=True)}
    )


def rejected_delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines that their loader would set aside, with their file and fault."""
    tables = Tables(spark, data_dir)
    return union_all(
        archive.read_archived(
            tables.delivery_files, tables.delivery_lines, loader
        ).rejects
        for loader in delivery.all_loaders()
    )


def delivery_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: its loader, its accepted and rejected lines, and the columns it lacks."""
    tables = Tables(spark, data_dir)
    return quality.audit_deliveries(
        tables.delivery_files, tables.delivery_lines, delivery.all_loaders()
    )


def bond_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the versions of each bond's symbol and issuer name, with the dates they were valid."""
    stages = PersistedStages(spark, create_scratch_dir(spark, "names"))
    return stages.table(
        "name_history", lambda: _build_name_history(Tables(spark, data_dir))
    )


def daily_prices_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unfiltered bond-day prices with the symbol and issuer name known on each day."""
    tables = Tables(spark, data_dir)
    return names.with_names(daily_prices(tables.trades), _build_name_history(tables))


def daily_yield_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dirty price, yield and duration per bond-day, with the coupon and maturity known by then."""
    tables = Tables(spark, data_dir)
    daily = daily_prices(_get_priced_trades(tables))
    return yields.compute_yields_and_durations(
        yields.with_terms(daily, _load_bond_names(tables))
    )


def grade_change_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each upgrade and downgrade, with the return against the market and the customer flows."""
    tables = Tables(spark, data_dir)
    return grades.find_grade_changes(
        _get_priced_trades(tables), _load_bond_names(tables)
    )


def grade_yield_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: a yield curve per month and credit grade, and how far each bond lies from it."""
    tables = Tables(spark, data_dir)
    stages = PersistedStages(spark, create_scratch_dir(spark, "curves"))
    return curves.run_yield_curve_stages(
        stages, daily_prices(_get_priced_trades(tables)), _load_bond_names(tables)
    )


def _get_priced_trades(tables: Tables) -> DataFrame:
    return filter_regular_trades(
        filter_prices(tables.trades, tables.holidays).trades, schemas.ENHANCED
    )


def _unpack_delivery(tables: Tables, loaders: list[delivery.Loader]) -> str:
    delivery_dir = create_scratch_dir(tables.spark, "delivery")
    return archive.unpack(
        tables.delivery_files, tables.delivery_lines, delivery_dir, loaders
    )


def _build_extracts(tables: Tables, loader: delivery.Loader) -> Extracts:
    output_dir = create_scratch_dir(tables.spark, "extracts")
    return Extracts(tables.spark, _unpack_delivery(tables, [loader]), output_dir)


def _build_name_history(tables: Tables) -> DataFrame:
    return names.build_name_history(_load_bond_names(tables))


def _load_bond_names(tables: Tables) -> DataFrame:
    listed = archive.read_archived(
        tables.delivery_files, tables.delivery_lines, delivery.bond_names_loader()
    )
    return delivery.with_file_dates(listed.rows)
