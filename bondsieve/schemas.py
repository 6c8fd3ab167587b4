"""Feed schemas, plus the constants and keys shared by all pipeline steps.

Two feeds cover the same market. The *academic* feed identifies dealers; the *enhanced* feed only
indicates whether the counterparty is a customer, an affiliate or a dealer. Reporting rules for both
changed on 6 February 2012, which splits their reports into a *pre* and a *post* era.

`int` dates are encoded as yyyymmdd and `int` times as HHMMSS. Either may contain invalid values.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

Schema = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""

# The first day of the post era.
RULE_CHANGE_DATE = 20120206

BOND_DAY_KEY = ("cusip_id", "trd_exctn_dt")

ACADEMIC_PRE: Schema = {
    "rec_ct_nb": "bigint",
    "prev_rec_ct_nb": "bigint",
    "cusip_id": "string",
    "bond_sym_id": "string",
    "scrty_type_cd": "string",
    "trd_exctn_dt": "int",
    "exctn_tm": "int",
    "trd_rpt_dt": "int",
    "trd_rpt_tm": "int",
    "entrd_vol_qt": "double",
    "rptd_pr": "double",
    "rpt_side_cd": "string",
    "rptg_mkt_mp_id": "string",
    "rptg_side_gvp_mp_id": "string",
    "cntra_mp_id": "string",
    "cntra_gvp_id": "string",
    "trc_st": "string",
    "asof_cd": "string",
    "wis_cd": "string",
    "spcl_pr_fl": "string",
    "trdg_mkt_cd": "string",
    "agu_trd_id": "string",
    "sale_cndtn_cd": "string",
    "sale_cndtn2_cd": "string",
    "cmsn_trd_fl": "string",
    "yld_sign_cd": "string",
    "yld_pt": "double",
    "buy_cmsn_rt": "double",
    "buy_cpcty_cd": "string",
    "sell_cmsn_rt": "double",
    "sell_cpcty_cd": "string",
    "dissem_fl": "string",
}

ACADEMIC_POST: Schema = {
    "rec_ct_nb": "bigint",
    "cusip_id": "string",
    "issue_sym_id": "string",
    "prdct_sbtp_cd": "string",
    "trd_exctn_dt": "int",
    "exctn_tm": "int",
    "trd_rpt_dt": "int",
    "trd_rpt_tm": "int",
    "entrd_vol_qt": "double",
    "rptd_pr": "double",
    "rpt_side_cd": "string",
    "rptg_party_id": "string",
    "rptg_party_gvp_id": "string",
    "cntra_party_id": "string",
    "cntra_party_gvp_id": "string",
    "trd_st_cd": "string",
    "asof_cd": "string",
    "systm_cntrl_dt": "int",
    "systm_cntrl_nb": "bigint",
    "prev_trd_cntrl_dt": "int",
    "prev_trd_cntrl_nb": "bigint",
    "first_trd_cntrl_dt": "int",
    "first_trd_cntrl_nb": "bigint",
    "wis_dstrd_cd": "string",
    "spcl_pr_fl": "string",
    "trdg_mkt_cd": "string",
    "lckd_in_fl": "string",
    "trd_mdfr_late_cd": "string",
    "trd_mdfr_sro_cd": "string",
    "no_rmnrn_cd": "string",
    "yld_drctn_cd": "string",
    "calcd_yld_pt": "double",
    "buyer_cmsn_amt": "double",
    "buyer_cpcty_cd": "string",
    "sllr_cmsn_amt": "double",
    "sllr_cpcty_cd": "string",
    "pblsh_fl": "string",
}

# Columns common to both academic eras after their names are normalized.
ACADEMIC_TRADE_COLUMNS = (
    "rec_ct_nb",
    "cusip_id",
    "bond_sym_id",
    "prdct_sbtp_cd",
    "trd_exctn_dt",
    "trd_exctn_tm",
    "trd_rpt_dt",
    "trd_rpt_tm",
    "entrd_vol_qt",
    "rptd_pr",
    "rpt_side_cd",
    "rptg_party_id",
    "rptg_party_gvp_id",
    "cntra_party_id",
    "cntra_party_gvp_id",
    "trc_st",
    "asof_cd",
    "wis_cd",
    "spcl_pr_fl",
    "trdg_mkt_cd",
    "lckd_in_fl",
    "sale_cndtn_cd",
    "cmsn_trd_fl",
    "yld_sign_cd",
    "yld_pt",
    "buy_cmsn_rt",
    "buy_cpcty_cd",
    "sell_cmsn_rt",
    "sell_cpcty_cd",
    "dissem_fl",
)

# Schema of a cleaned enhanced trade. Raw reports also have columns linking them to other reports.
ENHANCED_TRADES: Schema = {
    "cusip_id": "string",
    "trd_exctn_dt": "date",
    "trd_exctn_tm": "int",
    "trc_st": "string",
    "wis_fl": "string",
    "cmsn_trd": "string",
    "entrd_vol_qt": "double",
    "rptd_pr": "double",
    "days_to_sttl_ct": "int",
    "rpt_side_cd": "string",
    "buy_cpcty_cd": "string",
    "sell_cpcty_cd": "string",
    "cntra_mp_id": "string",
    "spcl_trd_fl": "string",
    "trdg_mkt_cd": "string",
    "lckd_in_ind": "string",
    "rptg_party_type": "string",
    "stlmnt_dt": "int",
    "yld_sign_cd": "string",
    "yld_pt": "double",
}

ENHANCED_REPORTS: Schema = {
    **ENHANCED_TRADES,
    "bond_sym_id": "string",
    "trd_rpt_dt": "int",
    "trd_rpt_tm": "int",
    "asof_cd": "string",
    "msg_seq_nb": "bigint",
    "orig_msg_seq_nb": "bigint",
}

BOND_NAMES: Schema = {
    "cusip_id": "string",
    "bond_sym_id": "string",
    "issuer_nm": "string",
    "scrty_ds": "string",
    "cpn_rt": "double",
    "mtrty_dt": "int",
    "grade_cd": "string",
}

DAILY_PRICES: Schema = {
    "cusip_id": "string",
    "trd_exctn_dt": "date",
    "clean_price": "double",
    "volume": "double",
    "transaction_number": "bigint",
}

HOLIDAYS: Schema = {"holiday_dt": "date"}

DELIVERY_FILES: Schema = {
    "file_id": "bigint",
    "folder": "string",
    "file_name": "string",
    "header_text": "string",
}

DELIVERY_LINES: Schema = {
    "line_id": "bigint",
    "file_id": "bigint",
    "line_text": "string",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to the DDL string accepted by Spark readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())


@dataclass(frozen=True)
class FeedColumns:
    """Feed-specific names of the cleaned trade columns used by the shared pricing steps."""

    counterparty: str
    when_issued: str
    special_price: str
    commission: str


ACADEMIC = FeedColumns("cntra_party_id", "wis_cd", "spcl_pr_fl", "cmsn_trd_fl")
ENHANCED = FeedColumns("cntra_mp_id", "wis_fl", "spcl_trd_fl", "cmsn_trd")
