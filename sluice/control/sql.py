"""Shared DuckDB common table expressions (CTEs) for the jobs' reference queries.

Each package's ``sql`` module implements its jobs in the simplest possible SQL, without regard
for scalability. The tests compare the Spark jobs against those reference queries.
"""


def build_elements_cte(table: str) -> str:
    """Build the ``elements`` CTE, which unnests the JSON arrays in a dependency table."""
    return f"""
    lists AS (
        SELECT *, CASE WHEN json_valid(bronze_tables) THEN
                      CASE WHEN json_type(bronze_tables) = 'ARRAY'
                           THEN from_json(bronze_tables, '["VARCHAR"]') END END AS names
        FROM {table}),
    elements AS (
        SELECT silver_table_name, load_date, generate_subscripts(names, 1) AS list_position,
               unnest(names) AS bronze_table
        FROM lists)"""


def build_current_config_cte(table: str) -> str:
    """Build the ``current_config`` CTE, which selects the latest config row per target."""
    return f"""
    current_config AS (
        SELECT * FROM {table}
        QUALIFY row_number() OVER (
            PARTITION BY silver_table_name
            ORDER BY updated_at DESC NULLS LAST, transformation_logic_type DESC,
                     transformation_logic DESC) = 1)"""


def utc_date(timestamp: str) -> str:
    """Return SQL for a timestamp's UTC date, independent of the connection's time zone."""
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def parse_utc_timestamp(text: str) -> str:
    """Return SQL that strictly parses yyyy-MM-dd HH:mm:ss as UTC, yielding null if invalid."""
    return f"""
        CASE WHEN regexp_full_match({text}, '\\d{{4}}-\\d\\d-\\d\\d ([01]\\d|2[0-3]):\\d\\d:\\d\\d')
              AND NOT starts_with({text}, '0000')
             THEN try_cast({text} || '+00' AS TIMESTAMPTZ) END"""


ELEMENTS_CTE = build_elements_cte("silver_dependencies")

SOURCES_CTE = f"""{ELEMENTS_CTE},
    sources AS (
        SELECT DISTINCT silver_table_name, bronze_table
        FROM elements WHERE bronze_table IS NOT NULL)"""

DEPENDENCY_CHECK_CTE = """
    gate AS (
        SELECT silver_table_name, count(*) AS total_dependent_bronze_tables,
               count(*) FILTER (load_status = 'Completed')
                   AS total_completed_dependent_bronze_tables,
               bool_and(load_status IS NOT DISTINCT FROM 'Completed')
                   AS all_dependent_tables_loaded
        FROM elements JOIN bronze_load_status ON table_name = bronze_table
        GROUP BY silver_table_name)"""

LATEST_STATUS_CTE = """
    latest AS (
        SELECT * FROM bronze_load_status
        QUALIFY row_number() OVER (
            PARTITION BY table_name
            ORDER BY start_time DESC NULLS LAST, end_time DESC NULLS LAST,
                     load_status DESC NULLS LAST) = 1)"""

CURRENT_CONFIG_CTE = build_current_config_cte("silver_config")

EDGES_CTE = """
    targets AS (SELECT DISTINCT silver_table_name AS name FROM silver_config),
    links AS (
        SELECT DISTINCT node, trim(piece, ' ') AS upstream
        FROM (SELECT silver_table_name AS node, unnest(string_split(dependencies, ',')) AS piece
              FROM silver_config)
        WHERE trim(piece, ' ') <> '')"""

LOGS_CTE = """
    logs AS (
        SELECT 'bronze' AS layer, * FROM bronze_load_status
        UNION ALL SELECT 'silver', * FROM silver_load_status)"""

TIMED_LOADS_CTE = f"""{LOGS_CTE},
    timed AS (
        SELECT DISTINCT layer, table_name, start_time, end_time,
               epoch_us(end_time) - epoch_us(start_time) AS micros
        FROM logs WHERE load_status = 'Completed' AND end_time >= start_time)"""
