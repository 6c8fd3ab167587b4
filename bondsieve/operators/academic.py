"""Unify the pre- and post-2012 academic feeds, build transactions and deduplicate trades."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from bondsieve.functions.dates import number_to_date
from bondsieve.functions.frames import alias_conflicting_names, with_column_once, quoted
from bondsieve.operators import academic_post, academic_pre
from bondsieve.operators.interdealer import LOT_KEY, drop_duplicate_sells
from bondsieve.operators.parties import add_locked_in_sides, drop_wash_trades
from bondsieve.schemas import ACADEMIC_POST, ACADEMIC_TRADE_COLUMNS, Schema
from bondsieve.storage.scratch import materialize

# Map each era's source column names to the unified schema.
POST_COLUMN_MAPPING = {
    "trd_st_cd": "trc_st",
    "issue_sym_id": "bond_sym_id",
    "wis_dstrd_cd": "wis_cd",
    "no_rmnrn_cd": "cmsn_trd_fl",
    "yld_drctn_cd": "yld_sign_cd",
    "calcd_yld_pt": "yld_pt",
    "exctn_tm": "trd_exctn_tm",
    "trd_mdfr_late_cd": "sale_cndtn_cd",
    "buyer_cmsn_amt": "buy_cmsn_rt",
    "buyer_cpcty_cd": "buy_cpcty_cd",
    "sllr_cmsn_amt": "sell_cmsn_rt",
    "sllr_cpcty_cd": "sell_cpcty_cd",
    "pblsh_fl": "dissem_fl",
}
PRE_COLUMN_MAPPING = {
    "rptg_mkt_mp_id": "rptg_party_id",
    "rptg_side_gvp_mp_id": "rptg_party_gvp_id",
    "scrty_type_cd": "prdct_sbtp_cd",
    "cntra_mp_id": "cntra_party_id",
    "cntra_gvp_id": "cntra_party_gvp_id",
    "agu_trd_id": "lckd_in_fl",
    "exctn_tm": "trd_exctn_tm",
}

# Columns used only to link related reports. They are not needed after cleaning.
BOOKKEEPING_COLUMNS = (
    "systm_cntrl_dt",
    "systm_cntrl_nb",
    "prev_trd_cntrl_dt",
    "prev_trd_cntrl_nb",
    "first_trd_cntrl_dt",
    "first_trd_cntrl_nb",
    "trd_mdfr_sro_cd",
    "prev_rec_ct_nb",
)

_UNIFIED_TYPES = {
    POST_COLUMN_MAPPING.get(name, name): dtype for name, dtype in ACADEMIC_POST.items()
}
TRANSACTION_SCHEMA: Schema = {
    name: _UNIFIED_TYPES[name] for name in ACADEMIC_TRADE_COLUMNS
}

DEAL_COLUMNS = (
    *LOT_KEY,
    "trd_exctn_tm",
    "rpt_side_cd",
    "rptg_party_id",
    "cntra_party_id",
)


def merge_eras(pre_trades: DataFrame, post_trades: DataFrame) -> DataFrame:
    """Union the cleaned trades of both eras, filling columns missing from one era with nulls.

    An extra column that collides with a unified column name is renamed to `delivered_<name>`.
    """
    merged = _standardise_columns(post_trades, POST_COLUMN_MAPPING).unionByName(
        _standardise_columns(pre_trades, PRE_COLUMN_MAPPING), allowMissingColumns=True
    )
    known_columns = [name for name in ACADEMIC_TRADE_COLUMNS if name in merged.columns]
    extra_columns = [name for name in merged.columns if name not in known_columns]
    return merged.selectExpr(*map(quoted, known_columns + extra_columns))


def merged_trades(pre_reports: DataFrame, post_reports: DataFrame) -> DataFrame:
    """Return the trades from both eras that were never withdrawn."""
    return merge_eras(
        academic_pre.clean(pre_reports, post_reports), academic_post.clean(post_reports)
    )


def to_transactions(trades: DataFrame) -> DataFrame:
    """Return one row per dealer and trade, dropping wash trades and adding locked-in sides."""
    return add_locked_in_sides(drop_wash_trades(trades))


def transactions(pre_reports: DataFrame, post_reports: DataFrame) -> DataFrame:
    """Build the dealer-level table, in which an interdealer trade appears once per dealer."""
    return to_transactions(merged_trades(pre_reports, post_reports))


def get_distinct_deals(pre_reports: DataFrame, post_reports: DataFrame) -> DataFrame:
    """Return one row per trade, with only its bond, parties, terms and execution time."""
    deals = transactions(pre_reports, post_reports).selectExpr(*DEAL_COLUMNS)
    return drop_duplicate_sells(materialize(deals).frame)


def parse_execution_dates(trades: DataFrame) -> DataFrame:
    """Parse the numeric execution date as a date. Invalid dates become null."""
    return with_column_once(trades, "trd_exctn_dt", number_to_date("trd_exctn_dt"))


def _standardise_columns(
    trades: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    target_names = {new for old, new in column_mapping.items() if old in trades.columns}
    conflicts = [name for name in trades.columns if name.lower() in target_names]
    aliased = trades.withColumnsRenamed(
        alias_conflicting_names(conflicts, trades.columns)
    )
    return aliased.withColumnsRenamed(dict(column_mapping)).drop(*BOOKKEEPING_COLUMNS)
