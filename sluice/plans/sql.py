"""Reference DuckDB queries that produce the expected results for the planning job tests."""

from sluice.control.sql import (
    CURRENT_CONFIG_CTE,
    ELEMENTS_CTE,
    DEPENDENCY_CHECK_CTE,
    LATEST_STATUS_CTE,
    SOURCES_CTE,
    utc_date,
)

SILVER_WORKLIST = """
    SELECT count(*) AS count_silver_tables,
           coalesce(list(silver_table_name ORDER BY silver_table_name), []) AS silver_table_names
    FROM silver_dependencies"""

WORKLIST_BATCHES = """
    WITH numbered AS (
        SELECT silver_table_name, row_number() OVER (ORDER BY silver_table_name) AS n
        FROM silver_dependencies)
    SELECT (n - 1) // 500 + 1 AS batch_no, count(*)::INT AS batch_size,
           list(silver_table_name ORDER BY n) AS silver_table_names
    FROM numbered GROUP BY batch_no"""

INCREMENTAL_WORKLIST = f"""
    WITH {SOURCES_CTE},
    successes AS (
        SELECT table_name AS silver_table_name, max(start_time) AS last_success
        FROM silver_load_status WHERE load_status = 'Completed' GROUP BY table_name),
    loads AS (
        SELECT table_name AS bronze_table, max(end_time) AS loaded_at
        FROM bronze_load_status WHERE load_status = 'Completed' GROUP BY table_name)
    SELECT silver_table_name, last_success, count(*) AS changed_sources,
           max(loaded_at) AS newest_source_load
    FROM sources JOIN loads USING (bronze_table) LEFT JOIN successes USING (silver_table_name)
    WHERE loaded_at IS NOT NULL AND (last_success IS NULL OR last_success < loaded_at)
    GROUP BY silver_table_name, last_success"""

RETRY_WORKLIST = f"""
    WITH {ELEMENTS_CTE}, {DEPENDENCY_CHECK_CTE}
    SELECT table_name, count(DISTINCT start_time) AS failed_runs,
           min(start_time) AS first_failed_at, max(start_time) AS last_failed_at,
           table_name IN (SELECT silver_table_name FROM gate WHERE all_dependent_tables_loaded)
               AS can_retry
    FROM silver_load_status f
    WHERE load_status = 'Failed' AND start_time IS NOT NULL
      AND table_name IN (SELECT silver_table_name FROM silver_dependencies)
      AND NOT EXISTS (
          SELECT 1 FROM silver_load_status c
          WHERE c.table_name = f.table_name AND c.load_status = 'Completed'
            AND c.start_time >= f.start_time)
    GROUP BY table_name"""

REFRESH_DUE = """
    WITH schedules AS (
        SELECT silver_table_name, lower(trim(refresh_frequency, ' ')) AS frequency
        FROM silver_config
        QUALIFY row_number() OVER (
            PARTITION BY silver_table_name
            ORDER BY updated_at DESC NULLS LAST, refresh_frequency DESC NULLS LAST) = 1),
    refreshes AS (
        SELECT silver_table_name, max(last_refreshed) AS last_refresh
        FROM (SELECT silver_table_name, last_refreshed FROM silver_config
              UNION ALL
              SELECT table_name, end_time FROM silver_load_status WHERE load_status = 'Completed')
        GROUP BY silver_table_name),
    intervals (frequency, wait_hours) AS (
        VALUES ('hourly', 1), ('daily', 24), ('weekly', 168), ('monthly', 720))
    SELECT silver_table_name, frequency, last_refresh,
           last_refresh + to_hours(wait_hours) AS due_at,
           CASE WHEN wait_hours IS NOT NULL
                THEN last_refresh IS NULL OR due_at <= TIMESTAMPTZ '2025-05-01 00:00:00+00'
           END AS is_due
    FROM schedules JOIN refreshes USING (silver_table_name) LEFT JOIN intervals USING (frequency)"""

DEPENDENCY_EDGES = f"""
    WITH {ELEMENTS_CTE}
    SELECT silver_table_name, list_position::INT AS list_position, bronze_table FROM elements"""

READINESS_ALL = f"WITH {ELEMENTS_CTE}, {DEPENDENCY_CHECK_CTE} SELECT * FROM gate"

READINESS_ONE = f"{READINESS_ALL} WHERE silver_table_name = 'sv_ops_overview'"

READINESS_SELECTED = f"""
    WITH {ELEMENTS_CTE},
    pairs AS (
        SELECT silver_table_name, load_status, unnest(['Completed', 'Failed']) AS completion_status
        FROM elements JOIN bronze_load_status ON table_name = bronze_table
        WHERE silver_table_name IN
            ('sv_ops_overview', 'sv_shared_calendar', 'sv_partner''s_view', 'SV_OPS_OVERVIEW'))
    SELECT silver_table_name, completion_status, count(*) AS total_dependent_bronze_tables,
           count(*) FILTER (load_status = completion_status)
               AS total_completed_dependent_bronze_tables,
           bool_and(load_status IS NOT DISTINCT FROM completion_status)
               AS all_dependent_tables_loaded
    FROM pairs GROUP BY silver_table_name, completion_status"""

DEPENDENCY_STATUS_DETAIL = f"""
    WITH {ELEMENTS_CTE},
    listed AS (
        SELECT silver_table_name, bronze_table, count(*) AS times_listed
        FROM elements WHERE bronze_table IS NOT NULL GROUP BY ALL)
    SELECT silver_table_name, bronze_table, times_listed, count(table_name) AS status_rows,
           count(*) FILTER (load_status = 'Completed') AS completed_rows,
           CASE status_rows WHEN 0 THEN 'ignored' WHEN completed_rows THEN 'passes' ELSE 'blocks'
           END AS effect
    FROM listed LEFT JOIN bronze_load_status ON table_name = bronze_table
    GROUP BY silver_table_name, bronze_table, times_listed"""

READINESS_STRICT = f"""
    WITH {SOURCES_CTE}, {LATEST_STATUS_CTE}
    SELECT silver_table_name, count(bronze_table) AS sources,
           count(*) FILTER (load_status = 'Completed') AS completed_sources,
           count(bronze_table) FILTER (table_name IS NULL) AS unreported_sources,
           coalesce(list(bronze_table ORDER BY bronze_table) FILTER (
               bronze_table IS NOT NULL AND load_status IS DISTINCT FROM 'Completed'), [])
               AS waiting_on,
           bool_and(load_status IS NOT DISTINCT FROM 'Completed') AS is_ready
    FROM (SELECT DISTINCT silver_table_name FROM silver_dependencies)
    LEFT JOIN sources USING (silver_table_name)
    LEFT JOIN latest ON table_name = bronze_table
    GROUP BY silver_table_name"""

READINESS_DISAGREEMENTS = f"""
    WITH {SOURCES_CTE}, {DEPENDENCY_CHECK_CTE}, {LATEST_STATUS_CTE},
    standard_passes AS (SELECT silver_table_name FROM gate WHERE all_dependent_tables_loaded),
    strict_passes AS (
        SELECT silver_table_name FROM sources LEFT JOIN latest ON table_name = bronze_table
        GROUP BY silver_table_name HAVING bool_and(load_status IS NOT DISTINCT FROM 'Completed'))
    SELECT silver_table_name, 'false_ready' AS kind,
           list(bronze_table ORDER BY bronze_table) AS causes
    FROM sources
    WHERE silver_table_name IN (FROM standard_passes EXCEPT FROM strict_passes)
      AND bronze_table NOT IN (SELECT table_name FROM bronze_load_status)
    GROUP BY silver_table_name
    UNION ALL
    SELECT silver_table_name, 'false_block', list(bronze_table ORDER BY bronze_table)
    FROM sources
    WHERE silver_table_name IN (FROM strict_passes EXCEPT FROM standard_passes)
      AND bronze_table IN (
          SELECT table_name FROM bronze_load_status WHERE load_status IS DISTINCT FROM 'Completed')
    GROUP BY silver_table_name"""

BLOCKER_IMPACT = f"""
    WITH {SOURCES_CTE}, {LATEST_STATUS_CTE},
    blocks AS (
        SELECT bronze_table, load_status,
               count(*) OVER (PARTITION BY silver_table_name) AS blockers
        FROM sources LEFT JOIN latest ON table_name = bronze_table
        WHERE load_status IS DISTINCT FROM 'Completed')
    SELECT bronze_table, load_status AS latest_status, count(*) AS blocked_targets,
           count(*) FILTER (blockers = 1) AS freed_targets,
           rank() OVER (ORDER BY count(*) DESC) AS impact_rank
    FROM blocks GROUP BY bronze_table, load_status"""

READINESS_FOR_LOAD_DATE = f"""
    WITH {ELEMENTS_CTE},
    firsts AS (
        SELECT silver_table_name, load_date, bronze_table, min(end_time) AS completed_at
        FROM elements LEFT JOIN bronze_load_status
          ON table_name = bronze_table AND load_status = 'Completed'
         AND {utc_date("end_time")} = load_date
        GROUP BY ALL)
    SELECT silver_table_name, load_date, count(bronze_table) AS sources,
           count(completed_at) AS loaded_sources,
           sources > 0 AND sources = loaded_sources AS is_ready,
           CASE WHEN is_ready THEN max(completed_at) END AS ready_at
    FROM (SELECT DISTINCT silver_table_name, load_date FROM silver_dependencies
          WHERE load_date IS NOT NULL)
    LEFT JOIN firsts USING (silver_table_name, load_date)
    GROUP BY silver_table_name, load_date"""

_SOURCE_STATES = """
    states AS (
        SELECT table_name AS source, end_time, max(load_status) AS state
        FROM bronze_load_status WHERE end_time IS NOT NULL GROUP BY ALL)"""

READINESS_BACKFILL = f"""
    WITH {SOURCES_CTE}, {_SOURCE_STATES},
    questions AS (
        SELECT *, DATE '2025-04-01' + unnest(range(30))::INT AS load_day FROM sources),
    verdicts AS (
        SELECT silver_table_name, load_day,
               bool_and(state IS NOT DISTINCT FROM 'Completed') AS ready
        FROM questions ASOF LEFT JOIN states
          ON source = bronze_table AND epoch_us(load_day + 1) > epoch_us(end_time)
        GROUP BY ALL)
    SELECT silver_table_name, (count(*) FILTER (ready))::INT AS ready_days,
           min(load_day) FILTER (ready) AS first_ready_day,
           max(load_day) FILTER (ready) AS last_ready_day
    FROM verdicts GROUP BY silver_table_name"""

AUDIT_GATE_REPLAY = f"""
    WITH {SOURCES_CTE}, {_SOURCE_STATES},
    questions AS (
        SELECT DISTINCT table_name, start_time, bronze_table
        FROM silver_load_status JOIN sources ON silver_table_name = table_name
        WHERE load_status = 'Completed' AND start_time IS NOT NULL)
    SELECT table_name, start_time, count(*) AS sources,
           count(*) FILTER (state = 'Completed') AS completed_sources,
           count(*) FILTER (source IS NULL) AS unreported_sources,
           bool_and(state IS NOT DISTINCT FROM 'Completed') AS was_ready
    FROM questions ASOF LEFT JOIN states ON source = bronze_table AND start_time >= end_time
    GROUP BY table_name, start_time"""

TRANSFORMATION_LOOKUP = f"""
    WITH {CURRENT_CONFIG_CTE},
    counts AS (
        SELECT silver_table_name, count(*) AS config_rows,
               count(DISTINCT (transformation_logic_type, transformation_logic)) AS variants
        FROM silver_config GROUP BY silver_table_name)
    SELECT silver_table_name, transformation_logic_type, transformation_logic,
           coalesce(config_rows, 0) AS config_rows, coalesce(variants, 0) AS variants
    FROM (SELECT DISTINCT silver_table_name FROM silver_dependencies)
    LEFT JOIN current_config USING (silver_table_name) LEFT JOIN counts USING (silver_table_name)"""

LOAD_PLAN = f"""
    WITH {ELEMENTS_CTE}, {DEPENDENCY_CHECK_CTE}, {CURRENT_CONFIG_CTE}
    SELECT silver_table_name,
           CASE WHEN all_dependent_tables_loaded IS NULL THEN 'no_status'
                WHEN NOT all_dependent_tables_loaded THEN 'blocked'
                WHEN transformation_logic_type IS NULL THEN 'no_config'
                WHEN transformation_logic_type = 'SQL' THEN 'run_sql'
                WHEN transformation_logic_type = 'Notebook' THEN 'run_notebook'
                ELSE 'unsupported' END AS planned_action,
           CASE WHEN planned_action IN ('run_sql', 'run_notebook') THEN transformation_logic
           END AS transformation_logic
    FROM (SELECT DISTINCT silver_table_name FROM silver_dependencies)
    LEFT JOIN gate USING (silver_table_name) LEFT JOIN current_config USING (silver_table_name)"""
