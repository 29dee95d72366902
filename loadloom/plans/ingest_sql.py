"""DuckDB reference queries for the ingest jobs."""

from loadloom.plans.inputs_sql import READINGS_CTE

_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = rf"^(\d{{4}}-\d\d-\d\d)(?:[T ]({_HOUR_MINUTE_PATTERN})(?:(:[0-5]\d)(\.\d+)?)?(?:Z|([+-]{_HOUR_MINUTE_PATTERN}))?)?$"
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"?)?(?:[^,\r\n]|\r[^,\n])*'
_CSV_RECORD_PATTERN = f"{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*"


def _build_trim_expr(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[ \t-\r]+|[ \t-\r]+$', '', 'g')"


def _build_date_repair_expr(expr: str) -> str:
    return rf"regexp_replace({expr}, '^(\d{{4}}-\d\d)-(\d)$', '\1-0\2')"


def _time(expr: str) -> str:
    date, hour_minute, seconds, fraction, offset = (
        f"nullif(regexp_extract({expr}, '{_TIMESTAMP_PATTERN}', {group}), '')"
        for group in range(1, 6)
    )
    return f"""CASE WHEN {expr} NOT LIKE '0000%' THEN
        try_cast({date} || ' ' || coalesce({hour_minute}, '00:00') || coalesce({seconds}, ':00')
                 || coalesce({fraction}[1:7], '') AS TIMESTAMP)
        - to_minutes(coalesce({offset}[1:3]::INT * 60 + ({offset}[1] || {offset}[5:6])::INT, 0))
    END"""


def _power(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"""


def _build_header_position_expr(*aliases: str) -> str:
    last_positions = (
        f"len(header) + 1 - list_position(list_reverse(header), '{alias}')"
        for alias in aliases
    )
    return f"coalesce({', '.join(last_positions)})::INT"


_PARSED_LINES_CTES = f"""
cells AS (
    SELECT line_id, export_file, {_build_trim_expr("id_pdl")} AS id, {_build_date_repair_expr(_build_trim_expr("horodate"))} AS stamp,
           {_build_trim_expr("valeur")} AS power
    FROM meter_export
),
parsed AS (
    SELECT line_id, export_file, nullif(id, '') AS customer_id, {_time("stamp")} AS read_at,
           {_power("power")} AS power_kw,
           customer_id IS NOT NULL AND read_at IS NOT NULL AND power_kw IS NOT NULL AS kept
    FROM cells
)"""

CLEAN_METER_EXPORT = f"""
WITH {_PARSED_LINES_CTES}
SELECT line_id, customer_id, read_at, power_kw, power_kw / 2 AS energy_kwh FROM parsed WHERE kept
"""

EXPORT_CLEANING_REPORT = f"""
WITH {_PARSED_LINES_CTES}
SELECT export_file, count(*) AS n_lines,
       count(*) - count(customer_id) AS bad_ids,
       count(*) - count(read_at) AS bad_times,
       count(*) - count(power_kw) AS bad_powers,
       count(*) FILTER (kept) AS n_kept,
       count(DISTINCT customer_id) FILTER (kept) AS n_customers,
       avg(power_kw) FILTER (kept) AS mean_power,
       bad_times = 0 AND bad_powers = 0 AS strict_ok
FROM parsed
GROUP BY export_file
"""

EXPORT_READINGS_CSV = f"""
WITH {READINGS_CTE}
SELECT reading_id, customer_id, read_at, power_kw, energy_kwh FROM readings
"""

_UPLOADS_CTES = f"""
texts AS (
    SELECT file_id, list_filter(
        regexp_extract_all(regexp_replace(csv_text, '^' || chr(65279), ''), '{_CSV_RECORD_PATTERN}'),
        lambda line: line <> ''
    ) AS lines
    FROM upload_files
),
lines AS (SELECT file_id, unnest(lines) AS line, unnest(range(len(lines))) AS record_no FROM texts),
records AS (
    SELECT file_id, record_no, list_transform(
        regexp_extract_all(',' || line, ',({_CSV_FIELD_PATTERN})', 1),
        lambda field: {_build_trim_expr('''if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)''')}
    ) AS cells
    FROM lines
),
headers AS (
    SELECT file_id, coalesce(list_transform(cells, lambda cell: lower(cell)), []) AS header
    FROM upload_files LEFT JOIN (FROM records WHERE record_no = 0) USING (file_id)
),
roles AS (
    SELECT file_id, len(header)::INT AS n_columns,
           {_build_header_position_expr("timestamp", "datetime", "date", "time", "horodate")} AS time_col,
           {_build_header_position_expr("power_kw", "kw", "puissance_kw", "load_kw", "power", "valeur")} AS power_col,
           {_build_header_position_expr("customer_id", "id_pdl", "pdl", "id")} AS id_col,
           coalesce(
               list_position(list_transform(
                   header, lambda name: regexp_matches(name, 'power|consumption|valeur')
               ), true),
               nullif(least(len(header), 2), 0)
           )::INT AS value_col
    FROM headers
),
cells AS (
    SELECT file_id, record_no, nullif(cells[id_col], '') AS customer_id,
           cells[time_col] AS stamp, {_power("cells[power_col]")} AS power_kw
    FROM records JOIN roles USING (file_id)
    WHERE record_no > 0
),
strict AS (SELECT *, {_time("stamp")} AS read_at FROM cells),
verdicts AS (
    SELECT file_id, count(record_no) AS n_records,
           if(time_col IS NULL, NULL, n_records - count(read_at)) AS bad_times,
           if(power_col IS NULL, NULL, n_records - count(power_kw)) AS bad_powers,
           CASE WHEN n_columns = 0 THEN 'empty'
                WHEN time_col IS NULL THEN 'no_time_column'
                WHEN power_col IS NULL THEN 'no_power_column'
                WHEN bad_times > 0 THEN 'bad_time'
                WHEN bad_powers > 0 THEN 'bad_power'
                ELSE 'ok' END AS status
    FROM roles LEFT JOIN strict USING (file_id)
    GROUP BY file_id, n_columns, time_col, power_col
)"""

RESOLVE_UPLOAD_COLUMNS = f"WITH {_UPLOADS_CTES} SELECT * FROM roles"

VALIDATE_UPLOAD_FILES = f"WITH {_UPLOADS_CTES} SELECT * FROM verdicts"

LOAD_CONSUMPTION_FILES = f"""
WITH {_UPLOADS_CTES}
SELECT file_id, record_no, customer_id, read_at, power_kw, power_kw / 2 AS energy_kwh
FROM strict JOIN verdicts USING (file_id)
WHERE status = 'ok'
"""

CLEAN_UPLOAD_FILES = f"""
WITH {_UPLOADS_CTES},
repaired AS (SELECT * REPLACE ({_build_date_repair_expr("stamp")} AS stamp) FROM cells)
SELECT file_id, record_no, customer_id, {_time("stamp")} AS read_at, power_kw
FROM repaired
WHERE customer_id IS NOT NULL AND read_at IS NOT NULL AND power_kw IS NOT NULL
"""
