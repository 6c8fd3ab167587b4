"""Read delimited text files whose headers differ from file to file.

Spark's CSV reader maps fields by position across all files and tolerates malformed quoting. This
module instead reads all files together as splittable plain text and joins each line to its file's
column positions. A cheap first pass extracts each header and checks that all lines conform to it.
Only files that fail this check are scanned for malformed lines, and a final pass parses the valid
lines. Files are opened only on executors, which decompress them by extension (`.gz`, `.bz2`, etc.).
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bondsieve.functions.frames import with_columns, let, quoted, aggregate_by
from bondsieve.functions.parsing import parse
from bondsieve.operators.ordering import get_max_group_rows
from bondsieve.schemas import Schema
from bondsieve.sources.tables import SchemaError
from bondsieve.storage.scratch import broadcast_if_small, materialize

SOURCE_COLUMNS = ("folder", "file_name")

_RESERVED_NAME_PATTERN = re.compile(
    "(delivered_)*(_.*|folder|file_name|file_year|file_date)"
)
_REJECT_COLUMNS = (*SOURCE_COLUMNS, "fault", "line_text")
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_SIMPLE_FIELD_PATTERN = r'(?:"[^",]*+"|[^",]*+)'
# Data lines contain dates or amounts. If the header is the only line without one, it isn't repeated.
_HAS_NUMBER = "RLIKE '[0-9]{4}'"


@dataclass(frozen=True)
class Dialect:
    """Delimiter and quoting rules for splitting lines. All methods return SQL expressions."""

    separator: str
    quoting: bool = False

    def split(self, line: str) -> str:
        """Split a line into raw fields, dropping redundant quotes; null if quoting is malformed."""
        separator = rf"r'\{self.separator}'"
        if not self.quoting:
            return f"split({line}, {separator})"
        has_padding = f"""contains({line}, '" ') OR contains({line}, ' "')"""
        unquoted = f"""IF({has_padding}, {line}, replace({line}, '"'))"""
        return f"IF({_is_simple_csv_line(line)}, split({unquoted}, {separator}), {_split_quoted_fields(line)})"

    def width(self, line: str) -> str:
        """Count the fields in a line: 0 if it is empty, -1 if quoting is malformed."""
        count = f"octet_length({line}) - octet_length(replace({line}, '{self.separator}')) + 1"
        if self.quoting:
            quoted_count = f"coalesce(array_size({_split_quoted_fields(line)}), -1)"
            count = f"IF({_is_simple_csv_line(line)}, {count}, {quoted_count})"
        return f"IF({line} = '', 0, {count})"

    def fault(self) -> str:
        """Return the reject reason for `line_text` given `width` header fields; null if valid."""
        return f"""CASE WHEN line_text = '' THEN 'empty'
                        WHEN {self.width("line_text")} = width THEN NULL
                        WHEN {self.width("line_text")} = -1 THEN 'quoting'
                        ELSE 'field_count' END"""

    def text(self, field: str) -> str:
        """Unquote a raw field if it is quoted; otherwise trim surrounding spaces."""
        if not self.quoting:
            return f"trim({field})"
        unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
        return f"""IF(startswith({field}, '"'), {unquoted}, trim({field}))"""

    def names(self, header: str) -> str:
        """Parse a header into lowercase column names."""
        return f"transform({self.split(header)}, field -> lower({self.text('field')}))"


PIPE_SEPARATED = Dialect("|")
COMMA_SEPARATED = Dialect(",", quoting=True)


@dataclass(frozen=True)
class LoadResult:
    """Typed `rows` and `rejects` (reason in `fault`), both with their source folder and file name.

    `parsed` holds the rows plus the raw text of their numeric and date values, in the columns given
    by `texts`. The raw text is null if the file lacks the column. `further` lists the extra columns
    found in each folder, as a mapping from header name to output column name.
    """

    parsed: DataFrame
    texts: Mapping[str, str]
    rejects: DataFrame
    further: Mapping[str, Mapping[str, str]]

    @property
    def rows(self) -> DataFrame:
        return self.parsed.drop(*self.texts.values())


def get_raw_text_columns(schema: Schema) -> dict[str, str]:
    """Map each non-string column to the column that holds its raw text."""
    return {
        name: f"_text_{name}" for name, dtype in schema.items() if dtype != "string"
    }


def read_files(
    listing: DataFrame, dialect: Dialect, schema: Schema, all_required: bool = False
) -> LoadResult:
    """Read the files in `listing`, which has `path`, `uri`, `folder` and `file_name` columns.

    The output has the columns in `schema`, plus any extra columns in the files as strings. A column
    missing from a file is blank in that file's rows, or raises if `all_required` is set. An extra
    column is renamed to `delivered_<name>` if it starts with `_` or collides with a source
    metadata column.
    """
    spark = listing.sparkSession
    file_stats, paths = _inspect_files(listing, dialect)
    expected = f"array({', '.join(map(_to_sql_literal, schema))})"
    missing = f"nullif(array_join(array_except({expected}, coalesce(names, array())), ', '), '')"
    file_metadata = materialize(
        with_columns(file_stats, names=dialect.names("header_text")),
        unreadable="min(IF(is_valid_utf8(header_text), NULL, folder || '/' || file_name))",
        lacking=f"min(file_name || ': the header lacks ' || {missing})",
        further=f"to_json(collect_set(struct(folder, array_except(names, {expected}) AS names)))",
        irregular="to_json(collect_list(IF(is_regular, NULL, path)))",
        bulky="to_json(collect_list(IF(is_bulky, path, NULL)))",
        bulky_lines="sum(IF(is_bulky, lines, 0))",
    )
    metrics = file_metadata.figures
    if metrics["unreadable"]:
        raise SchemaError(
            f"{metrics['unreadable']} is neither UTF-8 text nor named as compressed"
        )
    if all_required and not file_metadata.rows:
        raise SchemaError(
            "there is no file to read; names may not start with '.' or '_'"
        )
    if all_required and metrics["lacking"]:
        raise SchemaError(metrics["lacking"])
    extras_by_folder: dict[str, set[str]] = defaultdict(set)
    for header in json.loads(metrics["further"]):
        extras_by_folder[header["folder"]].update(
            filter(None, header.get("names") or ())
        )
    extra_columns = {
        name: _escape_column_name(name)
        for name in sorted(set().union(*extras_by_folder.values()))
    }
    headers = file_metadata.lookup.select(
        "uri", *SOURCE_COLUMNS, "header_text", "names", "is_regular"
    )
    files = _with_column_positions(headers, [*schema, *extra_columns])

    def validate_lines(lines: DataFrame) -> DataFrame:
        return with_columns(
            lines.join(files, "uri"), fault=f"IF(is_regular, NULL, {dialect.fault()})"
        )

    oversized_paths, irregular_paths = (
        json.loads(metrics[key]) for key in ("bulky", "irregular")
    )
    lines = _read_lines(spark, sorted(set(paths).difference(oversized_paths)))
    if oversized_paths:
        num_partitions = math.ceil(metrics["bulky_lines"] / get_max_group_rows(spark))
        lines = lines.union(
            _read_lines(spark, oversized_paths).repartition(num_partitions)
        )
    is_valid_data = "fault IS NULL AND line_text != header_text"
    accepted = validate_lines(lines).filter(is_valid_data)
    rejected = accepted.limit(0)
    if irregular_paths:
        # An input split can't distinguish the header from a later duplicate, so quarantine all
        # copies with the malformed lines. Then drop one per file and treat the rest as data.
        suspect_lines = validate_lines(_read_lines(spark, irregular_paths)).filter(
            f"NOT ({is_valid_data})"
        )
        quarantined = materialize(
            suspect_lines, headers="count_if(line_text = header_text)"
        )
        if quarantined.figures["headers"] < len(irregular_paths):
            raise SchemaError("a file changed while it was read")
        rejected = quarantined.frame.filter("line_text != header_text")
        if quarantined.figures["headers"] > len(irregular_paths):
            repeated_headers = _find_repeated_headers(quarantined.frame)
            accepted = accepted.union(repeated_headers.filter("fault IS NULL"))
            rejected = rejected.union(repeated_headers.filter("fault IS NOT NULL"))
    return LoadResult(
        parsed=_parse_columns(
            accepted,
            dialect,
            {**schema, **dict.fromkeys(extra_columns.values(), "string")},
        ),
        texts=get_raw_text_columns(schema),
        rejects=rejected.selectExpr(*_REJECT_COLUMNS),
        further={
            folder: {
                name: extra_columns[name] for name in sorted(extras_by_folder[folder])
            }
            for folder in extras_by_folder
        },
    )


def read_unparsed(listing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the listed files (with headers) and their raw data lines, joinable on `file_id`."""
    file_stats, paths = _inspect_files(listing, PIPE_SEPARATED)
    headers = materialize(file_stats.select("uri", *SOURCE_COLUMNS, "header_text"))
    parts = with_columns(headers.frame, file_id="xxhash64(folder, file_name)")
    raw_lines = _read_lines(listing.sparkSession, paths)
    lines = raw_lines.join(broadcast_if_small(parts, headers.rows), "uri")
    data_lines = lines.filter("line_text != header_text").union(
        _find_repeated_headers(lines)
    )
    return parts.drop("uri").dropDuplicates(["file_id"]), data_lines.select(
        "file_id", "line_text"
    )


def parse_lines(
    files: DataFrame, lines: DataFrame, dialect: Dialect, schema: Schema
) -> LoadResult:
    """Parse already loaded `lines` using the headers in `files`, joined on `file_id`."""
    column_positions = _with_column_positions(
        with_columns(files, names=dialect.names("header_text")), schema
    )
    validated = with_columns(
        lines.join(column_positions, "file_id"), fault=dialect.fault()
    )
    return LoadResult(
        parsed=_parse_columns(validated.filter("fault IS NULL"), dialect, schema),
        texts=get_raw_text_columns(schema),
        rejects=validated.filter("fault IS NOT NULL").selectExpr(*_REJECT_COLUMNS),
        further={},
    )


def _is_simple_csv_line(line: str) -> str:
    """Build a SQL predicate: no field contains a comma or quote, so splitting on commas is safe."""
    pattern = rf"^{_SIMPLE_FIELD_PATTERN}(?:,{_SIMPLE_FIELD_PATTERN})*+\z"
    return f"""(NOT contains({line}, '"') OR {line} RLIKE r'{pattern}')"""


def _split_quoted_fields(line: str) -> str:
    """Build SQL that extracts a CSV line's raw fields by regex; null if quoting is malformed."""
    return rf"""IF({line} RLIKE r'^{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z',
        regexp_extract_all({line} || ',', r'({_CSV_FIELD_PATTERN}),'), NULL)"""


def _escape_column_name(name: str) -> str:
    """Prefix an extra column's name if reserved. Distinct names never collide, even across files."""
    return f"delivered_{name}" if _RESERVED_NAME_PATTERN.fullmatch(name) else name


def _with_column_positions(files: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace each file's header `names` with the field count and the indices of `columns`."""
    positions = ", ".join(
        f"INT(array_position(names, {_to_sql_literal(name)})) - 1" for name in columns
    )
    return files.selectExpr(
        "* EXCEPT (names)",
        "array_size(names) AS width",
        f"array({positions}) AS places",
    )


def _inspect_files(listing: DataFrame, dialect: Dialect) -> tuple[DataFrame, list[str]]:
    """Return the header and line count of each non-empty file, along with all listed paths.

    `is_regular` marks files in which every line after the header is known to be valid. `is_bulky`
    marks compressed files whose first split, usually the whole file, is too large for one task.
    """
    spark = listing.sparkSession
    files = listing.select("path", "uri", *SOURCE_COLUMNS).toArrow()
    paths = files["path"].to_pylist()
    lines = _read_lines(
        spark,
        paths,
        "IF(_metadata.file_block_start = 0, monotonically_increasing_id(), NULL) AS place",
        "_metadata.file_size",
    )
    file_stats = aggregate_by(
        with_columns(
            lines,
            width=dialect.width("line_text"),
            is_wordy=f"line_text NOT {_HAS_NUMBER}",
        ),
        ["uri", "file_size"],
        header_text="min_by(line_text, place)",
        lines="count(*)",
        widths="collect_set(width)",
        wordy="count_if(is_wordy)",
        first_split="count(place)",
        text_bytes="sum(octet_length(line_text))",
    )
    has_one_header = f"wordy = 1 AND header_text NOT {_HAS_NUMBER}"
    classified = with_columns(
        file_stats,
        is_regular=f"size(widths) = 1 AND widths[0] > 0 AND {has_one_header}",
        is_bulky=f"text_bytes > file_size AND first_split > {get_max_group_rows(spark)}",
    )
    return (
        classified.join(
            broadcast_if_small(spark.createDataFrame(files), len(paths)), "uri"
        ),
        paths,
    )


def _read_lines(spark: SparkSession, paths: Sequence[str], *columns: str) -> DataFrame:
    escaped_paths = [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths]
    lines = spark.read.text(escaped_paths)
    return lines.selectExpr(
        "_metadata.file_path AS uri", "value AS line_text", *columns
    )


def _find_repeated_headers(lines: DataFrame) -> DataFrame:
    """Return the lines that match their file's header, excluding one occurrence per file."""
    header_lines = lines.filter("line_text = header_text")
    return header_lines.exceptAll(header_lines.distinct())


def _parse_columns(lines: DataFrame, dialect: Dialect, schema: Schema) -> DataFrame:
    # Clean all fields in one transform. Per-field codegen would be too large for the JVM to compile.
    cleaned = f"transform(places, place -> {dialect.text('get(fields, place)')})"
    field_exprs = (
        f"get(texts, {index}) AS {quoted(name)}" for index, name in enumerate(schema)
    )
    typed_exprs = (
        f"{parse(quoted(name), dtype)} AS {quoted(name)}"
        for name, dtype in schema.items()
    )
    raw_exprs = (
        f"{name} AS {raw_name}"
        for name, raw_name in get_raw_text_columns(schema).items()
    )
    tokenized = with_columns(
        lines, texts=let("fields", dialect.split("line_text"), cleaned)
    )
    return tokenized.selectExpr(*SOURCE_COLUMNS, *field_exprs).selectExpr(
        *SOURCE_COLUMNS, *typed_exprs, *raw_exprs
    )


def _to_sql_literal(text: str) -> str:
    """Convert header text to a SQL literal, hex-encoded so that it needs no escaping."""
    return f"STRING(X'{text.encode().hex()}')"
