"""Read and unpack archived deliveries, stored as a files table (with headers) and a lines table."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from bondsieve.functions.frames import with_columns, aggregate_by
from bondsieve.operators.ordering import Ordering, with_row_numbers
from bondsieve.session import get_shuffle_partitions
from bondsieve.sources.delimited import LoadResult, parse_lines
from bondsieve.sources.delivery import Loader, escape_file_name
from bondsieve.storage.files import Folder
from bondsieve.storage.scratch import materialize

LINES_PER_PART = 1_000_000


def read_archived(files: DataFrame, lines: DataFrame, loader: Loader) -> LoadResult:
    """Parse the archived files selected by `loader` without unpacking them."""
    return parse_lines(
        files.filter(loader.selects), lines, loader.dialect, loader.layout
    )


def unpack(
    files: DataFrame,
    lines: DataFrame,
    delivery_dir: str,
    loaders: Sequence[Loader] | None = None,
    lines_per_part: int = LINES_PER_PART,
    compress: bool = False,
) -> str:
    """Extract all archived files, or only those selected by `loaders`, into `delivery_dir`.

    A file with more than `lines_per_part` lines becomes a folder of part files written in parallel.
    Each part starts with the header, and sorting the parts by name preserves line order. Spark
    generates its own output names, so files are renamed afterwards using `escape_file_name`.
    Existing files are never overwritten. With `compress`, files are gzipped and end in `.gz`.
    """
    if loaders is not None:
        files = files.filter(" OR ".join(f"({loader.selects})" for loader in loaders))
    part_counts = aggregate_by(
        lines, ["file_id"], parts=f"ceil(count(*) / {lines_per_part})"
    )
    files_with_counts = files.join(part_counts, "file_id", "left").fillna({"parts": 1})
    file_metadata = materialize(files_with_counts, long_files="count_if(parts > 1)")
    headers = file_metadata.frame.selectExpr(
        "file_id",
        "explode(sequence(0, parts - 1)) AS part",
        "BIGINT(NULL) AS line_id",
        "header_text AS line_text",
    )
    single_part_lines = lines.join(
        file_metadata.lookup.filter("parts = 1"), "file_id", "semi"
    )
    data_lines = single_part_lines.selectExpr("file_id", "0", "line_id", "line_text")
    if file_metadata.figures["long_files"]:
        large_files = file_metadata.lookup.filter("parts > 1").select("file_id")
        ordering = Ordering(["file_id"], ["line_id"], crowded=large_files)
        numbered = with_row_numbers(
            lines.join(large_files, "file_id", "semi"), ordering, "line_no"
        )
        part = f"(line_no - 1) DIV {lines_per_part}"
        data_lines = data_lines.union(
            numbered.selectExpr("file_id", part, "line_id", "line_text")
        )
    spark = files.sparkSession
    delivery = Folder(spark, delivery_dir)
    staging_dir = f"_unpacking-{uuid.uuid4().hex}"
    codec, suffix = ("gzip", ".gz") if compress else ("none", "")
    (
        with_columns(headers.union(data_lines), piece="file_id || '_' || part")
        .repartition(get_shuffle_partitions(spark), "piece")
        .sortWithinPartitions("piece", "line_id")
        .select("piece", "line_text")
        .write.partitionBy("piece")
        .text(delivery.path_of(staging_dir), compression=codec)
    )
    files_by_id = {
        str(file.file_id): file
        for file in file_metadata.frame.drop("header_text").collect()
    }
    for staged_path in delivery.matching(f"{staging_dir}/piece=*/part-*"):
        file_id, part = staged_path.split("/")[1].removeprefix("piece=").split("_")
        file = files_by_id[file_id]
        target_path = _get_target_path(file.folder, file.file_name) + suffix
        if file.parts > 1:
            target_path += f"/part-{part:0>6}.txt{suffix}"
        delivery.move(staged_path, target_path)
    return delivery_dir


def _get_target_path(folder: str, file_name: str) -> str:
    for name in (folder, file_name):
        if name in ("", ".", "..") or "/" in name:
            raise ValueError(f"archived name {name!r} would leave its folder")
    return f"{escape_file_name(folder)}/{escape_file_name(file_name)}"
