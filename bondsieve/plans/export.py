"""Export an academic delivery to CSV without cleaning: both era extracts and yearly bond names."""

from __future__ import annotations

from collections import ChainMap, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit, struct

from bondsieve import schemas
from bondsieve.functions.concurrency import run_concurrently
from bondsieve.functions.frames import quoted, aggregate_by, union_all, make_unique_name
from bondsieve.plans.loading import Extracts
from bondsieve.schemas import Schema
from bondsieve.sources.delivery import DEFAULT_MAX_YEAR, FIRST_YEAR
from bondsieve.storage.files import Folder
from bondsieve.storage.stages import CSV_OPTIONS, JobResult

_DATED_NAMES_SCHEMA: Schema = {
    "file_year": "int",
    "file_date": "date",
    **schemas.BOND_NAMES,
}


@dataclass(frozen=True)
class _OutputGroup:
    """Outputs (`names`) that share a header. `output` is a SQL expression for a row's output name.

    `further` maps the source names of extra columns to their names in `rows`.
    """

    rows: DataFrame
    names: list[str]
    output: str
    layout: Schema
    further: Mapping[str, str]

    @property
    def header(self) -> dict[str, str]:
        """CSV header names mapped to their columns. Source names are used unless they collide."""
        header = {name: name for name in self.layout}
        for name, column in sorted(self.further.items()):
            header[column if name in header else name] = column
        return header

    def write(self, folder: Folder) -> None:
        partition_col = make_unique_name("output", self.header)
        columns = (
            f"{quoted(column)} AS {quoted(name)}"
            for name, column in self.header.items()
        )
        group_rows = self.rows.filter(expr(self.output).isin(self.names))
        output_rows = group_rows.selectExpr(
            f"{self.output} AS {partition_col}", *columns
        )
        staging_dir = f"_draft-{self.names[0]}"
        output_rows.write.options(**CSV_OPTIONS).partitionBy(partition_col).csv(
            folder.path_of(staging_dir)
        )
        for partition_dir in folder.entries(staging_dir):
            folder.move(
                f"{staging_dir}/{partition_dir}",
                partition_dir.removeprefix(f"{partition_col}="),
            )

    def read_values(self, folder: Folder) -> DataFrame:
        """Read the outputs back with their types and unpivot to one row per normalised value."""
        column_types = {name: self.layout.get(name, "string") for name in self.header}
        schema = {
            f"field_{index}": dtype for index, dtype in enumerate(column_types.values())
        }
        paths = [folder.path_of(name) for name in self.names if folder.exists(name)]
        reader = self.rows.sparkSession.read.options(**CSV_OPTIONS).schema(
            schemas.to_ddl(schema)
        )
        values = (
            struct(
                lit(name).alias("column_name"),
                lit(dtype == "string").alias("is_text"),
                # Adding zero normalises -0.0 to 0.0.
                expr(f"STRING({field}{' + 0' if dtype == 'double' else ''})").alias(
                    "value"
                ),
            )
            for (name, dtype), field in zip(column_types.items(), schema, strict=True)
        )
        output_name = expr(
            "element_at(split(_metadata.file_path, '/'), -2) AS output_name"
        )
        exported = reader.csv(paths).select(output_name, *schema)
        return exported.select("output_name", inline(array(*values)))


def export_delivery(
    spark: SparkSession,
    delivery_dir: str,
    output_dir: str,
    max_year: int = DEFAULT_MAX_YEAR,
) -> JobResult:
    """Write the CSV directories `pre`, `post` and `names_<year>`, skipping empty outputs.

    Each has its loader's columns plus any extra columns in its source files. No cleaning is
    applied. The result profiles the written files per output and column: row count, non-empty and
    distinct value counts, and total text length. Outputs are written to `<output_dir>/csv`. A
    later run reuses them if the delivery is unchanged, and otherwise replaces them all.
    """
    extracts = Extracts(spark, delivery_dir, output_dir, max_year)
    stages = extracts.stages
    groups = list(_iter_output_groups(extracts, max_year))

    def write(path: str) -> None:
        folder = Folder(spark, path)
        run_concurrently(spark, (partial(group.write, folder) for group in groups))

    stages.export("csv", write)
    folder = Folder(spark, stages.report.paths["csv"])
    keys = ["output_name", "column_name"]
    values = union_all(group.read_values(folder) for group in groups)
    column_stats = aggregate_by(
        aggregate_by(values, [*keys, "is_text", "value"], copies="count(*)"),
        keys,
        row_count="sum(copies)",
        filled="sum(IF(value != '', copies, 0))",
        distinct_values="count_if(value != '')",
        text_length="sum(IF(is_text, copies * coalesce(length(value), 0), NULL))",
    )
    return stages.result(column_stats)


def _iter_output_groups(extracts: Extracts, max_year: int) -> Iterator[_OutputGroup]:
    load_tasks = [extracts.academic_pre, extracts.academic_post, extracts.bond_names]
    pre, post, bond_names = run_concurrently(extracts.stages.spark, load_tasks)
    metrics = extracts.stages.report.figures
    eras = {"pre": (pre, schemas.ACADEMIC_PRE), "post": (post, schemas.ACADEMIC_POST)}
    for era, (rows, schema) in eras.items():
        extra_columns = ChainMap(*metrics[f"{era}_extract_further_columns"].values())
        yield _OutputGroup(rows, [era], f"'{era}'", schema, extra_columns)

    outputs_by_columns = defaultdict(list)
    for year in range(FIRST_YEAR, max_year + 1):
        extra_columns = metrics["bond_names_further_columns"].get(str(year), {})
        outputs_by_columns[tuple(extra_columns.items())].append(f"names_{year}")
    for columns, names in outputs_by_columns.items():
        yield _OutputGroup(
            bond_names,
            names,
            "'names_' || file_year",
            _DATED_NAMES_SCHEMA,
            dict(columns),
        )
