"""Generate a fuzzed copy of the test tables. All data quality issues are synthetic."""

from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

# The only columns that the feeds guarantee to be non-null.
NON_NULL_COLUMNS = {
    "academic_pre_reports": {"rec_ct_nb", "trc_st", "trd_exctn_dt", "trd_rpt_dt"},
    "academic_post_reports": {
        "rec_ct_nb",
        "systm_cntrl_dt",
        "systm_cntrl_nb",
        "trd_exctn_dt",
        "trd_rpt_dt",
        "trd_st_cd",
    },
    "enhanced_reports": {"msg_seq_nb", "trc_st", "trd_exctn_dt", "trd_rpt_dt"},
    "saved_trades": {"cusip_id", "trc_st", "trd_exctn_dt"},
    "market_holidays": {"holiday_dt"},
    "delivery_lines": {"line_id", "file_id", "line_text"},
}

_PARTIES = ["C", "A", "", "d1", "d1", "d2", "d2", "é"]
_TIMES = [0, 100000, 100000, 101500, 101501, 106000]
_NUMBERS = list(range(1, 25))

# Keep cardinality low so that random rows produce ties, key collisions and cross-references.
VALUE_POOLS = {
    "cusip_id": ["TANGLE001", "TANGLE001", "TANGLE001", "tangle001", ""],
    "trd_rpt_dt": [20120203, 20120203, 20120206, 20130701, 20140231],
    "entrd_vol_qt": [0.0, 100_000.0, 100_000.0, 100_000.0],
    "rptd_pr": [0.0, 100.0, 100.0, 100.0, 110.0, 150.0],
    "rpt_side_cd": ["B", "B", "S", "S", "s"],
    "asof_cd": ["", "", "", "A", "R", "D"],
    "bond_sym_id": ["", "SYM"],
    "trc_st": ["T", "T", "T", "T", "W", "C", "X", "N"],
    "trd_st_cd": [*"T" * 12, "R", "X", "Y"],
    "systm_cntrl_nb": list(range(150)),
    "prev_trd_cntrl_nb": list(range(150)),
    **dict.fromkeys(["systm_cntrl_dt", "prev_trd_cntrl_dt"], [20120206, 20130701]),
    **dict.fromkeys(["exctn_tm", "trd_exctn_tm", "trd_rpt_tm"], _TIMES),
    **dict.fromkeys(["rec_ct_nb", "msg_seq_nb", "orig_msg_seq_nb"], _NUMBERS),
    **dict.fromkeys(["rptg_mkt_mp_id", "rptg_party_id", "cntra_party_id"], _PARTIES),
    "cntra_mp_id": ["C", "D", "D", "d1"],
}
DATE_POOLS = {
    pa.int32(): [20120203, 20120203, 20120206, 20120231],
    pa.date32(): [
        date(2012, 2, 3),
        date(2012, 2, 4),
        date(2012, 2, 6),
        date(2041, 1, 1),
    ],
}


def make_colliding_rows(
    table: pa.Table, rows: int, rng: np.random.Generator
) -> pa.Table:
    """Sample report rows, drawing their match and filter columns from low-cardinality pools."""
    pools = {**VALUE_POOLS, "trd_exctn_dt": DATE_POOLS[table["trd_exctn_dt"].type]}
    sample = table.take(rng.integers(20, size=rows))
    return pa.table(
        {
            name: (
                pa.array(rng.choice(pools[name], rows).tolist(), table[name].type)
                if name in pools
                else sample[name]
            )
            for name in table.column_names
        }
    )


def write_fuzzed_tables(source_dir: Path, target_dir: Path, seed: int = 7) -> None:
    """Copy the tables in random row order, injecting key collisions, duplicates and nulls."""
    rng = np.random.default_rng(seed)
    shutil.copyfile(
        source_dir / "delivery_files.parquet", target_dir / "delivery_files.parquet"
    )
    for name, non_null_columns in NON_NULL_COLUMNS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        if "trd_exctn_dt" in table.column_names:
            table = pa.concat_tables([table, make_colliding_rows(table, 1500, rng)])
        indices = np.arange(table.num_rows)
        if name != "delivery_lines":
            indices = np.concatenate(
                [indices, rng.choice(indices, len(indices) // 5), np.full(300, 5)]
            )
        table = table.take(rng.permutation(indices))
        columns = {
            column: (
                table[column]
                if column in non_null_columns
                else pc.if_else(rng.random(table.num_rows) < 0.02, None, table[column])
            )
            for column in table.column_names
        }
        pq.write_table(pa.table(columns), target_dir / f"{name}.parquet")
