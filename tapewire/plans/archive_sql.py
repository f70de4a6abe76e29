"""DuckDB SQL restating what the archive backfill jobs return.

Each constant states, over the ``instrument_archive`` table, what one job in
``tapewire.plans.jobs`` returns; the tests run both and compare.  They are
independent restatements: JSON rows are parsed by DuckDB's JSON reader, not
by Spark's.
"""

from __future__ import annotations

# Epoch integers to whole-second timestamps: truncating division, and NULL
# outside years 1 to 9999 (clamped before conversion so no branch overflows).
_SECONDS_TO_TS = (
    "CASE WHEN {s} BETWEEN -62135596800 AND 253402300799 "
    "THEN make_timestamp(least(greatest({s}, -62135596800), 253402300799) * 1000000) END"
)

ARCHIVE_WITH_TIMES = f"""
archive_times AS (
  SELECT src_partition, src_offset,
    {_SECONDS_TO_TS.format(s="(ds // 1000)")} AS ds,
    instance, market_type,
    {_SECONDS_TO_TS.format(s="(event_time // 1000)")} AS event_time,
    {_SECONDS_TO_TS.format(s="(log_time // 1000000)")} AS log_time,
    columns, rows
  FROM instrument_archive
)"""

ARCHIVE_INSTRUMENT_COLUMNS_SQL = f"""
WITH {ARCHIVE_WITH_TIMES}
SELECT src_partition, src_offset, ds, instance, market_type, event_time, log_time,
  CAST(generate_subscripts(columns, 1) - 1 AS INTEGER) AS column_pos,
  unnest(columns) AS column_name
FROM archive_times
"""

# One row per JSON row text; code only when it is a JSON string, data only
# when it is an array of numbers (else []), both NULL when the text is not an
# object.
_PARSED_ROWS = """
exploded AS (
  SELECT *, CAST(generate_subscripts(rows, 1) - 1 AS INTEGER) AS row_pos, unnest(rows) AS row_text
  FROM {source}
),
objects AS (
  SELECT *, CASE WHEN json_type(try_cast(row_text AS JSON)) = 'OBJECT'
                 THEN try_cast(row_text AS JSON) END AS obj
  FROM exploded
),
parsed AS (
  SELECT *,
    CASE WHEN json_type(obj, '$.code') = 'VARCHAR' THEN json_extract_string(obj, '$.code') END AS code,
    CASE WHEN obj IS NOT NULL THEN coalesce(
      CASE WHEN json_type(obj, '$.data') = 'ARRAY'
            AND len(list_filter(list_transform(json_extract(obj, '$.data[*]'), lambda x: json_type(x)),
                                lambda t: t NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT'))) = 0
           THEN try_cast(json_extract(obj, '$.data') AS DOUBLE[]) END,
      CAST([] AS DOUBLE[])) END AS data
  FROM objects
)"""

PARSE_INSTRUMENT_ROWS_SQL = (
    "WITH "
    + _PARSED_ROWS.format(source="instrument_archive")
    + """
SELECT src_partition, src_offset, ds, instance, market_type, event_time, log_time, row_pos, code, data
FROM parsed
"""
)

ARCHIVE_POSITION_VIEW_SQL = (
    f"WITH {ARCHIVE_WITH_TIMES},"
    + _PARSED_ROWS.format(source="archive_times")
    + """
SELECT src_partition, src_offset, ds, instance, market_type, event_time, log_time, row_pos, code,
  data[list_position(columns, 'target_position')] AS target_position,
  data[list_position(columns, 'real_position')] AS real_position,
  data[list_position(columns, 'market_value')] AS market_value,
  data[list_position(columns, 'target_market_value')] AS target_market_value,
  data[list_position(columns, 'server_position')] AS server_position
FROM parsed
"""
)

ARCHIVE_MARKET_VALUE_1MIN_SQL = f"""
WITH positions AS ({ARCHIVE_POSITION_VIEW_SQL})
SELECT date_trunc('minute', event_time) AS time, instance, sum(market_value) AS market_value
FROM positions
WHERE event_time IS NOT NULL
GROUP BY ALL
"""

ARCHIVE_POSITION_1MIN_SQL = f"""
WITH positions AS ({ARCHIVE_POSITION_VIEW_SQL})
SELECT date_trunc('minute', event_time) AS time, instance,
  avg(real_position) AS real_position, avg(target_position) AS target_position
FROM positions
WHERE event_time IS NOT NULL
GROUP BY ALL
"""
