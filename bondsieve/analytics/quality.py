"""Data quality checks on the raw input: delivered files, report fields and reporting delays."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from bondsieve.functions.dates import (
    REPORT_DELAY,
    month_of,
    number_to_date,
    second_of_day,
)
from bondsieve.functions.frames import with_columns, quoted, aggregate_by, union_all
from bondsieve.functions.trades import HAS_BOND
from bondsieve.operators.joins import join_on
from bondsieve.operators.medians import compute_weighted_medians
from bondsieve.operators.ordering import Ordering
from bondsieve.sources.delimited import SOURCE_COLUMNS, LoadResult
from bondsieve.sources.delivery import Loader
from bondsieve.storage.scratch import materialize

REPORTING_DEADLINE_SECONDS = 900

_REPORT_MONTH = f"{month_of('trd_rpt_dt')} AS report_month"


def audit_deliveries(
    files: DataFrame, lines: DataFrame, loaders: Sequence[Loader]
) -> DataFrame:
    """Report each delivered file's loader, loaded and rejected line counts, and missing columns.

    A column counts as missing if another file with the same loader has it.
    """

    def case_by_loader(build_expr: Callable[[Loader], str]) -> str:
        cases = " ".join(
            f"WHEN '{loader.name}' THEN {build_expr(loader)}" for loader in loaders
        )
        return f"CASE loader {cases} END"

    loader_cases = " ".join(
        f"WHEN {loader.selects} THEN '{loader.name}'" for loader in loaders
    )
    file_metadata = materialize(
        with_columns(
            with_columns(files, loader=f"CASE {loader_cases} ELSE 'none' END"),
            names=case_by_loader(lambda loader: loader.dialect.names("header_text")),
        )
    )
    reject_reason = case_by_loader(lambda loader: loader.dialect.fault())
    counts = aggregate_by(
        with_columns(
            lines.join(file_metadata.lookup, "file_id"), width="array_size(names)"
        ),
        ["file_id"],
        line_count="count(*)",
        loaded=f"count_if(loader != 'none' AND {reject_reason} IS NULL)",
    )
    expected_columns = aggregate_by(
        file_metadata.frame.selectExpr("loader", "explode(names) AS name"),
        ["loader"],
        expected="sort_array(collect_set(name))",
    )
    audited = file_metadata.frame.join(counts, "file_id", "left").join(
        expected_columns, "loader", "left"
    )
    return audited.fillna(0).selectExpr(
        "folder",
        "file_name",
        "loader",
        "line_count",
        "loaded",
        "IF(loader = 'none', 0, line_count - loaded) AS rejected",
        "concat_ws(',', array_except(expected, coalesce(names, array()))) AS missing_columns",
    )


def profile_unparsed_values(load_results: Mapping[str, LoadResult]) -> DataFrame:
    """Count nulls by cause for each loader and numeric or date column.

    The causes are `absent` (column not in the file), `blank` (empty field) and `unparsed` (parse
    failure). For parse failures, also report the number of affected files and the most frequent
    raw value.
    """
    keys = ["loader", "column_name"]
    fields = union_all(
        _get_parse_outcomes(name, result) for name, result in load_results.items()
    )
    by_file = aggregate_by(
        fields, [*keys, "outcome", "text", "file"], fields="count(*)"
    )
    counts = materialize(by_file).frame
    outcomes = ("absent", "blank", "unparsed")
    totals = aggregate_by(
        counts,
        keys,
        loaded="sum(fields)",
        **{
            outcome: f"sum(IF(outcome = '{outcome}', fields, 0))"
            for outcome in outcomes
        },
        unparsed_files="count(DISTINCT file)",
    )
    unparsed_values = aggregate_by(
        counts.filter("text IS NOT NULL"), [*keys, "text"], rarity="-sum(fields)"
    )
    most_frequent = aggregate_by(
        unparsed_values, keys, commonest_text="min(struct(rarity, text)).text"
    )
    expected_columns = [
        {"loader": name, "column_name": column}
        for name, result in load_results.items()
        for column in result.texts
    ]
    expected_df = fields.sparkSession.createDataFrame(
        pa.Table.from_pylist(expected_columns)
    )
    return (
        expected_df.join(totals, keys, "left")
        .fillna(0)
        .join(most_frequent, keys, "left")
    )


def profile_field_quality(report_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count invalid fields and duplicate rows per report table and report month."""
    return union_all(
        _count_invalid_fields(name, table) for name, table in report_tables.items()
    )


def profile_reporting_delays(
    pre_reports: DataFrame, post_reports: DataFrame
) -> DataFrame:
    """Summarize the delay in seconds from execution to original report, per firm and month."""

    def select_original_reports(
        reports: DataFrame, status_column: str, firm_column: str
    ) -> DataFrame:
        return reports.filter(
            f"{status_column} = 'T' AND NOT asof_cd <=> 'R'"
        ).selectExpr(
            f"coalesce({firm_column}, '') AS dealer_id",
            _REPORT_MONTH,
            f"{REPORT_DELAY} AS delay",
        )

    reports = select_original_reports(pre_reports, "trc_st", "rptg_mkt_mp_id").union(
        select_original_reports(post_reports, "trd_st_cd", "rptg_party_id")
    )
    keys = ["dealer_id", "report_month"]
    delays = materialize(
        aggregate_by(
            reports, [*keys, "delay"], reports="count(*)", timed="count(delay)"
        )
    )
    return compute_weighted_medians(
        delays.frame,
        Ordering(keys, ["delay"]).measured(delays.frame, delays.rows),
        {"median_delay": "timed"},
        reports="sum(reports)",
        timed="sum(timed)",
        late_reports=f"sum(IF(delay > {REPORTING_DEADLINE_SECONDS}, timed, 0))",
        max_delay="max(delay)",
    ).selectExpr(*keys, "reports", "timed", "late_reports", "median_delay", "max_delay")


def _get_parse_outcomes(loader_name: str, result: LoadResult) -> DataFrame:
    """Return one `outcome` row per numeric or date field, with `text` and `file` for failures."""
    stack_args = ", ".join(
        f"'{name}', {text}, {name} IS NULL" for name, text in result.texts.items()
    )
    fields = with_columns(
        result.parsed.selectExpr(
            *SOURCE_COLUMNS,
            f"stack({len(result.texts)}, {stack_args}) AS (column_name, text, is_null)",
        ),
        outcome="""CASE WHEN text IS NULL THEN 'absent' WHEN text = '' THEN 'blank'
                        WHEN is_null THEN 'unparsed' ELSE 'parsed' END""",
    )
    return fields.selectExpr(
        f"'{loader_name}' AS loader",
        "column_name",
        "outcome",
        "IF(outcome = 'unparsed', text, NULL) AS text",
        "IF(outcome = 'unparsed', folder || '/' || file_name, NULL) AS file",
    )


def _count_invalid_fields(table_name: str, reports: DataFrame) -> DataFrame:
    types = dict(reports.dtypes)
    execution_date = (
        "trd_exctn_dt"
        if types["trd_exctn_dt"] == "date"
        else number_to_date("trd_exctn_dt")
    )
    execution_time = "trd_exctn_tm" if "trd_exctn_tm" in types else "exctn_tm"
    checks = {
        "no_bond": f"({HAS_BOND}) IS NOT TRUE",
        "odd_bond": rf"{HAS_BOND} AND NOT cusip_id RLIKE r'^[0-9A-Z]{{9}}\z'",
        "bad_date": f"{execution_date} IS NULL",
        "bad_time": f"{second_of_day(execution_time)} + {second_of_day('trd_rpt_tm')} IS NULL",
        "bad_price": "(rptd_pr > 0) IS NOT TRUE",
        "bad_volume": "(entrd_vol_qt > 0) IS NOT TRUE",
        "bad_side": "(rpt_side_cd IN ('B', 'S')) IS NOT TRUE",
    }
    counts = aggregate_by(
        reports,
        [f"'{table_name}' AS source_table", _REPORT_MONTH],
        reports="count(*)",
        **{check: f"count_if({condition})" for check, condition in checks.items()},
    )
    return join_on(counts, _count_duplicates(reports), ["report_month"], "left").fillna(
        0, ["repeats"]
    )


def _count_duplicates(reports: DataFrame) -> DataFrame:
    """Count exact duplicate rows per month, excluding the first occurrence of each.

    Only rows that share a hash are compared in full.
    """
    columns = list(map(quoted, reports.columns))
    hashed = with_columns(reports, _hash=f"xxhash64({', '.join(columns)})")
    duplicate_hashes = aggregate_by(hashed, ["_hash"], _copies="count(*)").filter(
        "_copies > 1"
    )
    row_counts = aggregate_by(
        join_on(hashed, duplicate_hashes, ["_hash"], "semi"),
        columns,
        _copies="count(*)",
    )
    return aggregate_by(row_counts, [_REPORT_MONTH], repeats="sum(_copies - 1)")
