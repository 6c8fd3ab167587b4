"""Read a delivery: one folder of daily trade and bond files per year, plus an `enhanced` folder.

    delivery/2011/0044-corp-academic-trade-data-2011-01-04.txt
    delivery/2011/0044-corp-bond-2011-01-12.txt
    delivery/enhanced/enhanced.csv

A large file may also arrive as a folder of the same name containing part files, each with a header.
Any file may be compressed, indicated by an additional extension such as `.gz` or `.bz2`.

Spark cannot read files with certain names, such as those starting with `.` or `_`. Once renamed
using `escape_file_name`, such a file is read and reported under its original name. Otherwise, a
loader that selects it fails with a descriptive error.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from bondsieve import schemas
from bondsieve.functions.dates import number_to_date
from bondsieve.functions.frames import with_columns, aggregate_by
from bondsieve.functions.parsing import CLOCK_TIME, extract_first_date
from bondsieve.schemas import RULE_CHANGE_DATE, Schema
from bondsieve.sources.delimited import (
    COMMA_SEPARATED,
    PIPE_SEPARATED,
    Dialect,
    LoadResult,
    read_files,
)
from bondsieve.sources.tables import SchemaError, create_file_stream_reader
from bondsieve.storage.files import Folder, is_hidden

# Inclusive range of year folders to read. The upper bound can be overridden.
FIRST_YEAR = 2002
DEFAULT_MAX_YEAR = 2021

# Case-insensitive file name substrings that identify trade files and bond files.
TRADE_FILE_TAG = "0044-corp-academic"
BOND_FILE_TAG = "0044-corp-bond"

FOLDER_YEAR = r"try_cast(regexp_substr(folder, r'^[0-9]{4}\z') AS int)"
FILE_DATE = extract_first_date("file_name")

_CHANGE_YEAR = RULE_CHANGE_DATE // 10000
_CHANGE_DATE = number_to_date(str(RULE_CHANGE_DATE))
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_ESCAPE_PREFIX = "%~"
_COMPRESSION_SUFFIX_PATTERN = r"\.(?:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)"
# A colon is parsed as a URI scheme delimiter, and a compression suffix triggers decompression.
_UNSAFE_NAME_PATTERN = re.compile(rf":|{_COMPRESSION_SUFFIX_PATTERN}$", re.IGNORECASE)
_CSV_PATH_PATTERN = re.compile(
    rf"\.csv(?:{_COMPRESSION_SUFFIX_PATTERN})?/*$", re.IGNORECASE
)


@dataclass(frozen=True)
class Loader:
    """Loader for one file type. `selects` is a SQL predicate on `folder` and `file_name`."""

    name: str
    selects: str
    dialect: Dialect
    layout: Schema

    def read(self, listing: DataFrame) -> LoadResult:
        """Read the matching files from a listing returned by `list_files`."""
        return read_files(listing.filter(self.selects), self.dialect, self.layout)


def academic_pre_loader() -> Loader:
    """Return the loader for pre-era trade files. The rule change year is split by file date."""
    predicate = f"""{_is_tagged(TRADE_FILE_TAG)} AND (
        {FOLDER_YEAR} BETWEEN {FIRST_YEAR} AND {_CHANGE_YEAR - 1}
        OR {FOLDER_YEAR} = {_CHANGE_YEAR} AND {FILE_DATE} < {_CHANGE_DATE})"""
    return Loader("academic_pre_load", predicate, PIPE_SEPARATED, schemas.ACADEMIC_PRE)


def academic_post_loader(max_year: int = DEFAULT_MAX_YEAR) -> Loader:
    """Return the loader for trade files from the rule change through `max_year`."""
    predicate = f"""{_is_tagged(TRADE_FILE_TAG)} AND (
        {FOLDER_YEAR} BETWEEN {_CHANGE_YEAR + 1} AND {max_year}
        OR {FOLDER_YEAR} = {_CHANGE_YEAR} AND {FILE_DATE} >= {_CHANGE_DATE})"""
    return Loader(
        "academic_post_load", predicate, PIPE_SEPARATED, schemas.ACADEMIC_POST
    )


def bond_names_loader(max_year: int = DEFAULT_MAX_YEAR) -> Loader:
    """Return the loader for bond master and supplemental files through `max_year`."""
    predicate = f"{_is_tagged(BOND_FILE_TAG)} AND {FOLDER_YEAR} BETWEEN {FIRST_YEAR} AND {max_year}"
    return Loader("bond_names_load", predicate, PIPE_SEPARATED, schemas.BOND_NAMES)


def enhanced_loader(clock_times: bool = False) -> Loader:
    """Return the loader for enhanced CSV extracts. `clock_times` also accepts HH:MM:SS times."""
    time_columns = (
        dict.fromkeys(["trd_exctn_tm", "trd_rpt_tm"], CLOCK_TIME) if clock_times else {}
    )
    schema = {**schemas.ENHANCED_REPORTS, **time_columns}
    return Loader("enhanced_csv_load", "folder = 'enhanced'", COMMA_SEPARATED, schema)


def academic_loaders(max_year: int = DEFAULT_MAX_YEAR) -> list[Loader]:
    return [
        academic_pre_loader(),
        academic_post_loader(max_year),
        bond_names_loader(max_year),
    ]


def all_loaders(max_year: int = DEFAULT_MAX_YEAR) -> list[Loader]:
    return [*academic_loaders(max_year), enhanced_loader()]


def escape_file_name(name: str) -> str:
    """Escape `name` if needed so that Spark can read the file as plain text."""
    if not (
        is_hidden(name)
        or name.startswith(_ESCAPE_PREFIX)
        or _UNSAFE_NAME_PATTERN.search(name)
    ):
        return name
    return _ESCAPE_PREFIX + re.sub("[%+.:]", lambda match: f"%{ord(match[0]):X}", name)


def list_files(
    spark: SparkSession, delivery_dir: str, streaming: bool = False
) -> DataFrame:
    """List `path`, `uri`, `folder` and `file_name` for each readable file without reading it.

    `stamp` is a metadata hash that changes when the file is rewritten. With `streaming`, return a
    streaming DataFrame that emits each file once.
    """
    root = Folder(spark, delivery_dir).qualified_path()
    segments = f"split(substr(path, {len(root) + 2}), '/')"
    reader = create_file_stream_reader(spark) if streaming else spark.read
    folder, file_name = (
        _unescape_file_name(f"get({segments}, {depth})") for depth in (0, 1)
    )
    return _list_files_under(reader, root, folder, file_name).filter(
        "file_name IS NOT NULL"
    )


def signatures(
    listing: DataFrame, loaders: Sequence[Loader]
) -> dict[str, dict[str, str]]:
    """Compute a signature per loader and folder to detect added, rewritten or removed files."""
    loader_exprs = ", ".join(
        f"IF({loader.selects}, '{loader.name}', NULL)" for loader in loaders
    )
    matched_files = with_columns(
        listing, loader=f"explode(array_compact(array({loader_exprs})))"
    )
    folder_signatures = aggregate_by(
        matched_files,
        ["loader", "folder"],
        signature="count(*) || ':' || bit_xor(stamp)",
    )
    signatures_by_loader: dict[str, dict[str, str]] = {
        loader.name: {} for loader in loaders
    }
    for loader, folder, signature in folder_signatures.collect():
        signatures_by_loader[loader][folder] = signature
    return signatures_by_loader


def require_readable(spark: SparkSession, delivery_dir: str, *loaders: Loader) -> None:
    """Raise `SchemaError` if any loader selects a hidden file that `list_files` would skip."""
    delivery = Folder(spark, delivery_dir)
    hidden_files = [
        {"folder": folder, "file_name": name}
        for folder in delivery.entries()
        for name in delivery.hidden_entries(folder)
    ]
    if not hidden_files:
        return
    predicate = " OR ".join(f"({loader.selects})" for loader in loaders)
    if (
        file := spark.createDataFrame(pa.Table.from_pylist(hidden_files))
        .filter(predicate)
        .first()
    ):
        raise SchemaError(
            f"{file.folder}/{file.file_name} cannot be read under that name;"
            f" rename it to {escape_file_name(file.file_name)}, or take it out of the delivery"
        )


def is_csv(path: str) -> bool:
    """Return whether a file or folder path ends in `.csv`, with an optional compression suffix."""
    return bool(_CSV_PATH_PATTERN.search(path))


def read_csv(spark: SparkSession, path: str, layout: Schema) -> LoadResult:
    """Read a CSV file or a folder of CSV files, requiring every column in `layout`."""
    folder, file_name = (f"element_at(split(path, '/'), {index})" for index in (-2, -1))
    files = _list_files_under(spark.read, path, folder, file_name)
    return read_files(files, COMMA_SEPARATED, layout, all_required=True)


def with_file_dates(rows: DataFrame) -> DataFrame:
    """Replace `folder` and `file_name` in loaded bond rows with `file_year` and `file_date`."""
    return rows.selectExpr(
        f"{FOLDER_YEAR} AS file_year",
        f"{FILE_DATE} AS file_date",
        "* EXCEPT (folder, file_name)",
    )


def _unescape_file_name(escaped: str) -> str:
    unescaped = f"try_url_decode(substr({escaped}, {len(_ESCAPE_PREFIX) + 1}))"
    return f"coalesce(IF(startswith({escaped}, '{_ESCAPE_PREFIX}'), {unescaped}, NULL), {escaped})"


def _is_tagged(tag: str) -> str:
    return f"contains(lower(file_name), '{tag}')"


def _list_files_under(
    reader: DataFrameReader | DataStreamReader,
    root: str,
    folder_expr: str,
    file_name_expr: str,
) -> DataFrame:
    files = reader.load(root, "binaryFile", _LISTING_SCHEMA, recursiveFileLookup="true")
    return files.selectExpr(
        "path",
        "_metadata.file_path AS uri",
        f"{folder_expr} AS folder",
        f"{file_name_expr} AS file_name",
        "xxhash64(path, length, modificationTime) AS stamp",
    )
