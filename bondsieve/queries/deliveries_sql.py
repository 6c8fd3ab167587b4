"""DuckDB SQL equivalents of the queries that load an archived delivery."""

from __future__ import annotations

from bondsieve import schemas
from bondsieve.queries import academic_sql, enhanced_sql, prices_sql
from bondsieve.schemas import Schema
from bondsieve.sources.delivery import all_loaders

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'


def _split_fields(line: str) -> str:
    return f"""CASE
        WHEN loader <> 'enhanced_csv_load' THEN [trim(f, ' ') FOR f IN string_split({line}, '|')]
        WHEN regexp_full_match({line} || ',', '(?:(?:{_CSV_FIELD_PATTERN}),)*')
        THEN [if(f LIKE '"%', replace(f[2:-2], '""', '"'), trim(f, ' '))
              FOR f IN regexp_extract_all({line} || ',', '({_CSV_FIELD_PATTERN}),', 1)] END"""


def parse_value(expr: str, data_type: str) -> str:
    """Build SQL that parses a raw string as the given type, returning null if invalid."""
    if data_type == "string":
        return f"coalesce({expr}, '')"
    if data_type == "date":
        return rf"""if(regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d|\d{{8}}'),
                       try_strptime(replace({expr}, '-', ''), '%Y%m%d')::DATE, NULL)"""
    pattern = (
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
        if data_type == "double"
        else r"[+-]?\d+"
    )
    parsed = f"try_cast({expr} AS {data_type})"
    return f"if(regexp_full_match({expr}, '{pattern}') AND isfinite({parsed}), {parsed}, NULL)"


def _cast_columns(schema: Schema) -> str:
    field_exprs = {name: f"fields[list_position(names, '{name}')]" for name in schema}
    return ", ".join(
        f"{parse_value(field_exprs[name], schema[name])} AS {name}" for name in schema
    )


def build_loading_ctes(max_year: int = 2021) -> str:
    """Build the `files`, `lines` and `accepted` (valid lines) CTEs for a delivery."""
    return rf"""
    described AS (
        SELECT *, if(regexp_full_match(folder, '\d{{4}}'), try_cast(folder AS INT), NULL)
                      AS file_year,
               try_cast(regexp_extract(file_name, '\d{{4}}-\d\d-\d\d') AS DATE) AS file_date,
               CASE WHEN file_name ILIKE '%0044-corp-academic%' AND (file_year BETWEEN 2002 AND 2011
                        OR file_year = 2012 AND file_date < '2012-02-06') THEN 'academic_pre_load'
                    WHEN file_name ILIKE '%0044-corp-academic%'
                        AND (file_year BETWEEN 2013 AND {max_year}
                        OR file_year = 2012 AND file_date >= '2012-02-06') THEN 'academic_post_load'
                    WHEN file_name ILIKE '%0044-corp-bond%'
                        AND file_year BETWEEN 2002 AND {max_year} THEN 'bond_names_load'
                    WHEN folder = 'enhanced' THEN 'enhanced_csv_load'
                    ELSE 'none' END AS loader
        FROM delivery_files),
    files AS (SELECT *, {_split_fields("lower(header_text)")} AS names FROM described),
    lines AS MATERIALIZED (
        SELECT *, {_split_fields("line_text")} AS fields FROM files JOIN delivery_lines USING (file_id)),
    accepted AS (FROM lines WHERE loader <> 'none' AND line_text <> '' AND len(fields) = len(names))
    """


PRE_EXTRACT = f"""
    WITH {build_loading_ctes()}
    SELECT {_cast_columns(schemas.ACADEMIC_PRE)} FROM accepted WHERE loader = 'academic_pre_load'
"""

POST_EXTRACT = f"""
    WITH {build_loading_ctes()}
    SELECT {_cast_columns(schemas.ACADEMIC_POST)} FROM accepted WHERE loader = 'academic_post_load'
"""

POST_REPORTS_ALL_YEARS = f"""
    WITH {build_loading_ctes(max_year=9999)}
    SELECT folder, file_name, {_cast_columns(schemas.ACADEMIC_POST)}
    FROM accepted WHERE loader = 'academic_post_load'
"""

BOND_NAMES = f"""
    WITH {build_loading_ctes()}
    SELECT file_year, file_date, {_cast_columns(schemas.BOND_NAMES)}
    FROM accepted WHERE loader = 'bond_names_load'
"""

ENHANCED_EXTRACT = f"""
    WITH {build_loading_ctes()}
    SELECT {_cast_columns(schemas.ENHANCED_REPORTS)} FROM accepted WHERE loader = 'enhanced_csv_load'
"""

DAILY_SAMPLES_FROM_FILES = f"""
    WITH academic_pre_reports AS MATERIALIZED ({PRE_EXTRACT}),
         academic_post_reports AS MATERIALIZED ({POST_EXTRACT})
    FROM ({academic_sql.DAILY_SAMPLES})
"""

DAILY_PRICES_FROM_FILES = f"""
    WITH enhanced_reports AS MATERIALIZED (FROM ({ENHANCED_EXTRACT}) WHERE trd_exctn_dt IS NOT NULL)
    FROM ({enhanced_sql.DAILY_PRICES})
"""

REJECTED_LINES = f"""
    WITH {build_loading_ctes()}
    SELECT folder, file_name,
           if(line_text = '', 'empty', if(fields IS NULL, 'quoting', 'field_count')) AS fault,
           line_text
    FROM lines ANTI JOIN accepted USING (line_id) WHERE loader <> 'none'
"""

FILE_AUDIT = f"""
    WITH {build_loading_ctes()}, known AS (SELECT DISTINCT loader, unnest(names) AS name FROM files)
    SELECT folder, file_name, loader,
           (SELECT count(*) FROM lines l WHERE l.file_id = f.file_id) AS line_count,
           (SELECT count(*) FROM accepted a WHERE a.file_id = f.file_id) AS loaded,
           (SELECT count(*) FROM lines l ANTI JOIN accepted USING (line_id)
            WHERE l.file_id = f.file_id AND l.loader <> 'none') AS rejected,
           (SELECT coalesce(string_agg(name, ',' ORDER BY name), '') FROM known k
            WHERE k.loader = f.loader AND k.loader <> 'none'
              AND NOT list_contains(f.names, name)) AS missing_columns
    FROM files f
"""

_LOADER_COLUMNS = ", ".join(
    str((loader.name, *column))
    for loader in all_loaders()
    for column in loader.layout.items()
)
_PARSE_CASES = " ".join(
    f"WHEN '{data_type}' THEN ({parse_value('text', data_type)})::VARCHAR"
    for data_type in ("string", "int", "bigint", "double", "date")
)
_FIELD_EXPRS = f"fields[list_position(names, column_name)] AS text, CASE kind {_PARSE_CASES} END AS value"

UNPARSED_VALUES = f"""
    WITH {build_loading_ctes()}, listed(loader, column_name, kind) AS (VALUES {_LOADER_COLUMNS}),
    cells AS (
        SELECT loader, column_name, file_id, {_FIELD_EXPRS},
               if(text <> '' AND value IS NULL, text, NULL) AS bad_text
        FROM listed LEFT JOIN accepted USING (loader) WHERE kind <> 'string')
    SELECT loader, column_name, count(file_id) AS loaded,
           count(file_id) FILTER (text IS NULL) AS absent, count(*) FILTER (text = '') AS blank,
           count(bad_text) AS unparsed,
           count(DISTINCT file_id) FILTER (bad_text IS NOT NULL) AS unparsed_files,
           first(bad_text ORDER BY copies DESC, bad_text) AS commonest_text
    FROM (SELECT *, count(bad_text) OVER (PARTITION BY loader, column_name, bad_text) AS copies
          FROM cells)
    GROUP BY ALL
"""

EXPORT_RECONCILIATION = f"""
    WITH {build_loading_ctes()}, listed(loader, column_name, kind) AS (VALUES {_LOADER_COLUMNS}),
    outputs AS (
        SELECT file_id, loader, names AS header,
               CASE loader WHEN 'academic_pre_load' THEN 'pre' WHEN 'academic_post_load' THEN 'post'
                           WHEN 'bond_names_load' THEN 'names_' || file_year END AS output_name
        FROM files WHERE output_name IS NOT NULL),
    written AS (
        SELECT output_name, column_name, coalesce(max(kind), 'string') AS kind
        FROM (SELECT output_name, column_name, kind FROM outputs JOIN listed USING (loader)
              UNION ALL SELECT output_name, unnest(header), NULL FROM outputs)
        WHERE column_name <> '' GROUP BY ALL),
    exported AS (FROM accepted JOIN outputs USING (file_id, loader)),
    cells AS (
        SELECT * EXCLUDE (text)
        FROM (SELECT output_name, column_name, kind, {_FIELD_EXPRS}
              FROM exported JOIN written USING (output_name))
        UNION ALL
        SELECT output_name, unnest(['file_year', 'file_date']), 'not text',
               unnest([file_year::VARCHAR, file_date::VARCHAR])
        FROM exported WHERE loader = 'bond_names_load')
    SELECT output_name, column_name, count(*) AS row_count, count(nullif(value, '')) AS filled,
           count(DISTINCT nullif(value, '')) AS distinct_values,
           sum(if(kind = 'string', length(value), NULL))::BIGINT AS text_length
    FROM cells GROUP BY ALL
"""

NAME_HISTORY = f"""
    WITH listed AS (
        SELECT DISTINCT ON (cusip_id, file_date) cusip_id, file_date, bond_sym_id, issuer_nm
        FROM ({BOND_NAMES}) WHERE cusip_id <> '' AND file_date IS NOT NULL
        ORDER BY cusip_id, file_date, bond_sym_id DESC, issuer_nm DESC),
    compared AS (
        SELECT *, [bond_sym_id, issuer_nm] IS DISTINCT FROM lag([bond_sym_id, issuer_nm])
                  OVER (PARTITION BY cusip_id ORDER BY file_date) AS is_new
        FROM listed),
    versions AS (
        SELECT cusip_id, min(file_date) AS valid_from, bond_sym_id, issuer_nm, count(*) AS snapshots
        FROM (SELECT *, sum(is_new::INT) OVER (PARTITION BY cusip_id ORDER BY file_date) AS number
              FROM compared)
        GROUP BY cusip_id, number, bond_sym_id, issuer_nm)
    SELECT cusip_id, valid_from,
           lead(valid_from) OVER (PARTITION BY cusip_id ORDER BY valid_from) AS valid_to,
           bond_sym_id, issuer_nm, snapshots
    FROM versions
"""

DAILY_PRICES_WITH_NAMES = f"""
    SELECT d.*, bond_sym_id, issuer_nm, valid_from AS named_since
    FROM ({prices_sql.UNFILTERED_DAILY_PRICES}) d
    ASOF LEFT JOIN ({NAME_HISTORY}) h ON h.cusip_id = d.cusip_id AND d.trd_exctn_dt >= valid_from
"""
