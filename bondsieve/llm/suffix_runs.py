"""Record layout, front coding and k-way merge for sorted runs of suffixes.

Each suffix is truncated to the span covered by its anchor's windows: `length` bytes in `ahead`, and
`before` bytes of left context in `behind`, nearest first. Both are zero-padded. The merge follows
Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bondsieve.llm.batches import (
    pack_binary,
    unpack_binary,
    lengths_to_offsets,
    find_run_offsets,
)

# Unsigned and big-endian, so that byte order matches numeric order.
ORIGIN = np.dtype([("document", ">u8"), ("version", ">u4"), ("position", ">u4")])
EXTENT = np.dtype([("length", ">u2"), ("before", ">u2"), ("origin", ORIGIN)])

RUN_SCHEMA = "part long, extents binary, shared binary, tails binary, behind binary, settled binary"

# (suffix bytes, suffix index across all input runs, run index)
_Entry = tuple[bytes, int, int]
_EXHAUSTED_SENTINEL = (-1, (b"", -1, -1))


def build_suffix_dtype(window: int, context_width: int) -> np.dtype:
    """Return a record dtype for suffixes whose bytes sort by content first and origin last."""
    return np.dtype(
        [
            ("ahead", "u1", (window,)),
            ("behind", "u1", (context_width,)),
            ("extent", EXTENT),
        ]
    )


def as_strings(rows: np.ndarray) -> np.ndarray:
    """View each record or byte-matrix row as a byte string that NumPy can sort and search."""
    rows = np.ascontiguousarray(rows)
    width = rows.itemsize * int(np.prod(rows.shape[1:]))
    return rows.view(f"S{width}").reshape(-1)


def compute_lcp_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each matrix row and the previous row."""
    differs = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=differs[1:, :-1])
    return differs.argmax(axis=1).astype(np.uint16)


def build_prefix_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return a mask with `width` columns that selects the first `lengths[i]` cells of row `i`."""
    return np.arange(width, dtype=np.uint16) < lengths.astype(np.uint16)[:, None]


def encode_runs(
    suffixes: np.ndarray, partition_ids: np.ndarray, is_resolved: np.ndarray
) -> pa.RecordBatch:
    """Encode suffixes, sorted by partition and content, as one front-coded run per partition.

    Each suffix stores only the bytes after its common prefix with the previous suffix. Suffixes
    flagged by `is_resolved` store only their extent, in the `settled` column.
    """
    starts = find_run_offsets(partition_ids)
    unresolved = suffixes[~is_resolved]
    offsets = lengths_to_offsets(~is_resolved)[starts]
    extents = unresolved["extent"].copy()
    ahead = unresolved["ahead"]
    behind = unresolved["behind"]
    lcps = compute_lcp_lengths(ahead)
    lcps[offsets[offsets < len(unresolved)]] = 0
    tail_mask = build_prefix_mask(
        extents["length"], ahead.shape[1]
    ) & ~build_prefix_mask(lcps, ahead.shape[1])
    context_mask = build_prefix_mask(extents["before"], behind.shape[1])
    return pa.record_batch(
        {
            "part": partition_ids[starts[:-1]],
            "extents": pack_binary(extents, offsets),
            "shared": pack_binary(lcps, offsets),
            "tails": pack_binary(
                ahead[tail_mask], _compute_tail_offsets(extents, lcps)[offsets]
            ),
            "behind": pack_binary(
                behind[context_mask], lengths_to_offsets(extents["before"])[offsets]
            ),
            "settled": pack_binary(suffixes["extent"][is_resolved], starts - offsets),
        }
    )


def merge_runs(
    runs: pa.Table, window: int, context_width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge `runs` and return the extents, LCP lengths and left contexts in suffix order."""
    extents = unpack_binary(runs["extents"], EXTENT)
    lcps = unpack_binary(runs["shared"], np.dtype(np.uint16))
    tails = unpack_binary(runs["tails"], np.dtype(np.uint8)).tobytes()
    lcp_list = lcps.tolist()
    tail_offsets = _compute_tail_offsets(extents, lcps).tolist()

    def read_run(run_index: int, start: int, end: int) -> Iterator[tuple[int, _Entry]]:
        suffix = b""
        for index in range(start, end):
            tail = tails[tail_offsets[index] : tail_offsets[index + 1]]
            suffix = (suffix[: lcp_list[index]] + tail).ljust(window, b"\0")
            yield lcp_list[index], (suffix, index, run_index)

    run_offsets = lengths_to_offsets(
        pc.binary_length(runs["extents"]).to_numpy() // EXTENT.itemsize
    )
    readers = [
        read_run(run_index, *span)
        for run_index, span in enumerate(pairwise(run_offsets.tolist()))
    ]
    order, merged_lcps = _loser_tree_merge(readers, window)
    behind = np.zeros((len(extents), context_width), np.uint8)
    behind[build_prefix_mask(extents["before"], context_width)] = unpack_binary(
        runs["behind"], np.dtype(np.uint8)
    )
    return extents[order], merged_lcps, behind[order]


def decode_runs(runs: pa.Table, window: int, context_width: int) -> np.ndarray:
    """Decode `runs` into full suffix records in run order, excluding resolved suffixes."""
    extents = unpack_binary(runs["extents"], EXTENT)
    lcps = unpack_binary(runs["shared"], np.dtype(np.uint16))
    suffixes = np.zeros(len(extents), build_suffix_dtype(window, context_width))
    suffixes["extent"], ahead, behind = extents, suffixes["ahead"], suffixes["behind"]
    tail_mask = build_prefix_mask(extents["length"], window) & ~build_prefix_mask(
        lcps, window
    )
    ahead[tail_mask] = unpack_binary(runs["tails"], np.dtype(np.uint8))
    behind[build_prefix_mask(extents["before"], context_width)] = unpack_binary(
        runs["behind"], np.dtype(np.uint8)
    )
    for position in range(window):
        source_rows = np.maximum.accumulate(
            np.arange(len(extents)) * (lcps <= position)
        )
        ahead[:, position] = ahead[source_rows, position]
    return suffixes


def _compute_tail_offsets(extents: np.ndarray, shared: np.ndarray) -> np.ndarray:
    return lengths_to_offsets(np.maximum(extents["length"], shared) - shared)


def _loser_tree_merge(
    readers: Sequence[Iterator[tuple[int, _Entry]]], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge runs with an LCP-aware loser tree, returning sorted entry indices and LCP lengths.

    Each node stores the loser of its last comparison and that loser's LCP with the winner. Once the
    winner is emitted, its successor and every loser on its path have a known LCP with it.
    The entry with the longer LCP wins without a byte comparison. Bytes are compared only on a
    tie, starting after the known common prefix.
    """
    num_leaves = len(readers)
    losers: list[_Entry] = [_EXHAUSTED_SENTINEL[1]] * num_leaves
    loser_lcps: list[int | None] = [None] * num_leaves

    def advance_run(run_index: int) -> tuple[int, _Entry]:
        lcp, entry = next(readers[run_index], _EXHAUSTED_SENTINEL)
        node = (num_leaves + run_index) >> 1
        while node:
            node_lcp = loser_lcps[node]
            if node_lcp is None:
                loser_lcps[node], losers[node] = lcp, entry
                break
            if node_lcp > lcp:
                loser_lcps[node], lcp = lcp, node_lcp
                losers[node], entry = entry, losers[node]
            elif node_lcp == lcp >= 0:
                entry_tail = int.from_bytes(entry[0][lcp:])
                node_tail = int.from_bytes(losers[node][0][lcp:])
                loser_lcps[node] = (
                    width - ((entry_tail ^ node_tail).bit_length() + 7) // 8
                )
                if node_tail < entry_tail:
                    losers[node], entry = entry, losers[node]
            node >>= 1
        return lcp, entry

    # An entry stops at the first empty node, so only the last initial insertion reaches the root.
    lcp, entry = [advance_run(run_index) for run_index in range(num_leaves)][-1]
    order, lcps = [], []
    while lcp >= 0:
        order.append(entry[1])
        lcps.append(lcp)
        lcp, entry = advance_run(entry[2])
    return np.array(order, np.int64), np.array(lcps, np.uint16)
