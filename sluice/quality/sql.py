"""Reference DuckDB queries that produce the expected results for the data quality job tests.

Name suggestions are omitted because DuckDB's edit distance counts bytes, not characters.
"""

from sluice.control.sql import (
    CURRENT_CONFIG_CTE,
    ELEMENTS_CTE,
    EDGES_CTE,
    LOGS_CTE,
    SOURCES_CTE,
)

DEPENDENCY_LIST_REPAIR = f"""
    WITH {ELEMENTS_CTE},
    formats AS (
        SELECT silver_table_name,
               CASE WHEN coalesce(trim(bronze_tables, ' '), '') = '' THEN 'missing'
                    WHEN names IS NOT NULL THEN 'json'
                    WHEN NOT regexp_matches(bronze_tables, '[\\[\\]{{}}"]') THEN 'csv'
                    ELSE 'malformed' END AS list_format,
               CASE list_format WHEN 'json' THEN names
                                WHEN 'csv' THEN string_split(bronze_tables, ',') END AS pieces
        FROM lists)
    SELECT silver_table_name, list_format,
           list_sort(list_distinct([trim(p, ' ') FOR p IN pieces IF trim(p, ' ') <> '']))
               AS sources
    FROM formats"""

DEPENDENCY_CONFIG_DRIFT = f"""
    WITH {SOURCES_CTE}, {EDGES_CTE},
    configured AS (
        SELECT node AS silver_table_name, upstream AS bronze_table FROM links
        WHERE upstream NOT IN (FROM targets UNION SELECT silver_table_name FROM lists))
    SELECT *
    FROM (SELECT *, 'gate_only' AS found_in FROM (FROM sources EXCEPT FROM configured)
          UNION ALL
          SELECT *, 'config_only' FROM (FROM configured EXCEPT FROM sources))
    WHERE silver_table_name IN (FROM targets INTERSECT SELECT silver_table_name FROM lists)"""

CONTROL_TABLE_ORPHANS = f"""
    WITH {SOURCES_CTE},
    targets AS (SELECT silver_table_name AS table_name FROM silver_dependencies),
    configured AS (SELECT silver_table_name FROM silver_config),
    audited AS (SELECT table_name FROM silver_load_status),
    listed AS (SELECT bronze_table FROM sources),
    reported AS (SELECT table_name FROM bronze_load_status)
    SELECT 'target_without_config' AS issue, * FROM (FROM targets EXCEPT FROM configured)
    UNION ALL SELECT 'config_without_target', * FROM (FROM configured EXCEPT FROM targets)
    UNION ALL SELECT 'target_never_audited', * FROM (FROM targets EXCEPT FROM audited)
    UNION ALL SELECT 'audit_without_target', * FROM (FROM audited EXCEPT FROM targets)
    UNION ALL SELECT 'source_without_status', * FROM (FROM listed EXCEPT FROM reported)
    UNION ALL SELECT 'unused_source', * FROM (FROM reported EXCEPT FROM listed)"""

SQL_UNDECLARED_SOURCES = f"""
    WITH {SOURCES_CTE}, {CURRENT_CONFIG_CTE},
    texts AS (
        SELECT silver_table_name,
               regexp_extract_all(transformation_logic, '[\\pL0-9_]+|[^\\pL0-9_]+') AS runs
        FROM current_config WHERE transformation_logic_type = 'SQL'),
    runs AS (
        SELECT silver_table_name, generate_subscripts(runs, 1) AS n, unnest(runs) AS run
        FROM texts),
    mentioned AS (
        SELECT silver_table_name, run AS bronze_table FROM runs
        WINDOW w AS (PARTITION BY silver_table_name ORDER BY n)
        QUALIFY lower(lag(run, 2) OVER w) = 'bronze' AND lag(run) OVER w IN ('.', '.`'))
    SELECT silver_table_name, bronze_table, count(*) AS mentions
    FROM mentioned ANTI JOIN sources USING (silver_table_name, bronze_table)
    GROUP BY ALL"""

CONFIG_VALIDATION = f"""
    WITH {CURRENT_CONFIG_CTE},
    last_edits AS (
        SELECT silver_table_name, max(refresh_frequency) AS frequency, max(owner_team) AS team,
               count(DISTINCT (transformation_logic_type, transformation_logic)) AS variants
        FROM (FROM silver_config QUALIFY rank() OVER (
                  PARTITION BY silver_table_name ORDER BY updated_at DESC NULLS LAST) = 1)
        GROUP BY ALL),
    edits AS (
        SELECT last_edits.*, transformation_logic_type AS kind, transformation_logic AS logic,
               lower(trim(kind, ' ')) IN ('sql', 'notebook') AS looks_runnable
        FROM last_edits JOIN current_config USING (silver_table_name))
    SELECT silver_table_name, 'misspelt_type' AS issue, kind AS found
    FROM edits WHERE looks_runnable AND kind NOT IN ('SQL', 'Notebook')
    UNION ALL SELECT silver_table_name, 'unsupported_type', kind FROM edits WHERE NOT looks_runnable
    UNION ALL SELECT silver_table_name, 'blank_logic', logic FROM edits WHERE trim(logic, ' ') = ''
    UNION ALL SELECT silver_table_name, 'tied_edits', NULL FROM edits WHERE variants > 1
    UNION ALL SELECT silver_table_name, 'unknown_frequency', frequency FROM edits
    WHERE coalesce(lower(trim(frequency, ' ')), '') NOT IN ('hourly', 'daily', 'weekly', 'monthly')
    UNION ALL SELECT silver_table_name, 'no_owner', team FROM edits
    WHERE coalesce(trim(team, ' '), '') = ''"""

CONFIG_HISTORY = """
    WITH edits AS (
        SELECT silver_table_name, transformation_logic_type, transformation_logic,
               coalesce(updated_at, created_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS valid_from
        FROM silver_config
        QUALIFY row_number() OVER (
            PARTITION BY silver_table_name, valid_from
            ORDER BY transformation_logic_type DESC, transformation_logic DESC) = 1),
    changes AS (
        SELECT * FROM edits
        WINDOW w AS (PARTITION BY silver_table_name ORDER BY valid_from)
        QUALIFY transformation_logic_type IS DISTINCT FROM lag(transformation_logic_type) OVER w
             OR transformation_logic IS DISTINCT FROM lag(transformation_logic) OVER w)
    SELECT silver_table_name, (row_number() OVER w)::INT AS version_no, transformation_logic_type,
           transformation_logic, valid_from, lead(valid_from) OVER w AS valid_to
    FROM changes
    WINDOW w AS (PARTITION BY silver_table_name ORDER BY valid_from)"""

STATUS_LOG_VALIDATION = f"""
    WITH {LOGS_CTE}
    SELECT layer, table_name, count(*) AS row_count,
           count(*) - count(DISTINCT (load_status, start_time, end_time, error_message,
                                      last_updated)) AS repeated_rows,
           count(*) FILTER (load_status IS NULL OR load_status NOT IN
                            ('Completed', 'Failed', 'Running', 'Cancelled')) AS unknown_status,
           count(*) FILTER (start_time IS NULL) AS missing_start,
           count(*) FILTER (load_status IN ('Completed', 'Failed') AND end_time IS NULL)
               AS missing_end,
           count(*) FILTER (end_time < start_time) AS ends_before_start,
           count(*) FILTER (load_status = 'Failed' AND coalesce(trim(error_message, ' '), '') = '')
               AS silent_failures,
           count(*) FILTER (last_updated > end_time + INTERVAL 1 HOUR) AS late_rows
    FROM logs GROUP BY layer, table_name"""
