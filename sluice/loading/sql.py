"""DuckDB reference queries that produce the expected results for the loading job tests.

Core runs execute configured statements and read the clock, so they have no reference query.
"""

from sluice import schemas
from sluice.control.sql import (
    CURRENT_CONFIG_CTE,
    ELEMENTS_CTE,
    DEPENDENCY_CHECK_CTE,
    LOGS_CTE,
    parse_utc_timestamp,
    utc_date,
)

FLEET_LOAD_RUN = f"""
    WITH {ELEMENTS_CTE}, {DEPENDENCY_CHECK_CTE}, {CURRENT_CONFIG_CTE},
    results AS (
        SELECT silver_table_name, TIMESTAMPTZ '2025-05-02 00:00:00+00' AS clock,
               CASE WHEN NOT all_dependent_tables_loaded
                    THEN 'Silver Table dependencies are not completed'
                    WHEN transformation_logic_type NOT IN ('SQL', 'Notebook')
                    THEN 'Unsupported transformation type' END AS problem
        FROM silver_dependencies JOIN gate USING (silver_table_name)
        LEFT JOIN current_config USING (silver_table_name)
        WHERE NOT all_dependent_tables_loaded OR transformation_logic_type IS NOT NULL)
    SELECT * FROM silver_load_status
    UNION ALL
    SELECT silver_table_name, CASE WHEN problem IS NULL THEN 'Completed' ELSE 'Failed' END,
           clock, clock, problem, clock
    FROM results"""

_CONTROL_CONTENT = {
    "bronze_load_status": (
        schemas.STATUS_LOG,
        "SELECT * REPLACE (NULL AS last_updated) FROM bronze_load_status",
    ),
    "silver_dependencies": (schemas.DEPENDENCIES, "FROM silver_dependencies"),
    "silver_config": (
        schemas.CONFIG,
        """SELECT * REPLACE (NULL AS last_refreshed, NULL AS created_at, NULL AS updated_at)
           FROM silver_config""",
    ),
    "silver_load_status": (schemas.STATUS_LOG, "FROM bronze_load_status WHERE false"),
}

CONTROL_TABLES_SETUP = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS control_table, '{field.name}' AS column_name,
           {position} AS column_position, '{field.dataType.simpleString()}' AS data_type,
           {position == 1 or field.name.startswith("transformation_logic")} AS is_required,
           count(*) AS row_count, count({field.name}) AS filled_count
    FROM ({query})"""
    for table, (schema, query) in _CONTROL_CONTENT.items()
    for position, field in enumerate(schema, start=1)
)


def _format_log_timestamp(timestamp_expr: str) -> str:
    formatted_expr = (
        f"strftime(make_timestamp(epoch_us({timestamp_expr})), '%Y-%m-%d %H:%M:%S.%f')"
    )
    return f"coalesce(replace({formatted_expr}, '.000000', ''), 'None')"


AUDIT_TRAIL = f"""
    SELECT *, 'TableName: ' || table_name || ', LoadStatus: ' || coalesce(load_status, 'None')
              || ', StartTime: ' || {_format_log_timestamp("start_time")}
              || ', EndTime: ' || {_format_log_timestamp("end_time")}
              || ', ErrorMessage: ' || coalesce(error_message, 'None') AS record_text
    FROM silver_load_status"""

SQL_TRANSFORMATION = """
    SELECT meter_id, count(*) AS deliveries, count(DISTINCT reading_id) AS readings,
           max(ingested_at) AS last_ingested_at
    FROM bronze_readings SEMI JOIN bronze_meters USING (meter_id)
    GROUP BY meter_id"""

NAMED_LOAD_READINGS = f"""
    WITH last_deliveries AS (
        SELECT * FROM bronze_readings WHERE reading_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY reading_id
            ORDER BY ingested_at DESC, kwh DESC NULLS LAST, read_at DESC NULLS LAST,
                     meter_id DESC NULLS LAST) = 1)
    SELECT reading_id, meter_id, {parse_utc_timestamp("read_at")} AS read_at,
           CASE WHEN regexp_full_match(trim(kwh, ' '), '-?[0-9]{{1,9}}(\\.[0-9]{{1,3}})?')
                THEN try_cast(trim(kwh, ' ') AS DECIMAL(12, 3)) END AS kwh,
           ingested_at
    FROM last_deliveries"""

NAMED_LOAD_METERS = """
    SELECT meter_id, change_id, site, tariff, changed_at, change_type = 'delete' AS is_deleted
    FROM bronze_meters WHERE meter_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY change_id DESC) = 1"""

NAMED_LOAD_SITE_USAGE = f"""
    WITH placed AS (
        SELECT read_at, kwh, site, tariff
        FROM ({NAMED_LOAD_READINGS}) r
        LEFT JOIN bronze_meters m ON m.meter_id = r.meter_id AND changed_at <= read_at
        QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY change_id DESC) = 1)
    SELECT {utc_date("read_at")} AS usage_day, lower(trim(site, ' ')) AS site,
           lower(trim(tariff, ' ')) AS tariff, count(*) AS readings,
           sum(kwh)::DECIMAL(22, 3) AS kwh
    FROM placed GROUP BY 1, 2, 3"""

READINGS_RECONCILIATION = f"""
    WITH delivered AS (
        SELECT {utc_date("ingested_at")} AS ingest_day, count(*) AS deliveries,
               count(*) FILTER (reading_id IS NULL) AS without_id
        FROM bronze_readings GROUP BY 1)
    SELECT ingest_day, deliveries, without_id,
           deliveries - without_id - count(reading_id) AS superseded,
           count(reading_id) AS stored, 0::BIGINT AS missing,
           count(reading_id) FILTER (read_at IS NULL) AS stored_without_time,
           count(reading_id) FILTER (kwh IS NULL) AS stored_without_kwh
    FROM delivered LEFT JOIN ({NAMED_LOAD_READINGS}) ON {utc_date("ingested_at")} = ingest_day
    GROUP BY ingest_day, deliveries, without_id"""

MESSAGES = f"""
    bodies AS (
        SELECT DISTINCT message_id, sent_at,
               CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END
               END AS report
        FROM status_feed),
    fields AS (
        SELECT *, report ->> 'table_name' AS table_name, report ->> 'load_status' AS load_status,
               report ->> 'start_time' AS start_text, report ->> 'end_time' AS end_text,
               report ->> 'error_message' AS error_message
        FROM bodies),
    messages AS (
        SELECT *, {parse_utc_timestamp("start_text")} AS start_time, {parse_utc_timestamp("end_text")} AS end_time,
               CASE WHEN report IS NULL THEN 'malformed'
                    WHEN coalesce(trim(table_name, ' '), '') = '' THEN 'no_table_name'
                    WHEN (start_text IS NULL) <> (start_time IS NULL)
                      OR (end_text IS NULL) <> (end_time IS NULL) THEN 'bad_time'
                    ELSE 'accepted' END AS verdict
        FROM fields)"""

BRONZE_STATUS_INGEST = f"""
    WITH {MESSAGES}
    SELECT message_id, verdict, table_name, load_status, start_time, end_time, error_message
    FROM messages WHERE verdict = 'accepted'
    UNION ALL BY NAME
    SELECT message_id, verdict FROM messages WHERE verdict <> 'accepted'"""

CURRENT_STATUS_UPSERT = """
    WITH reports AS (
        SELECT *, coalesce(last_updated >= TIMESTAMPTZ '2025-04-26 00:00:00+00', false) AS is_new
        FROM bronze_load_status)
    SELECT table_name, load_status, start_time, end_time, error_message,
           CASE WHEN bool_and(is_new) OVER (PARTITION BY table_name) THEN 'inserted'
                WHEN is_new THEN 'updated' ELSE 'kept' END AS merge_action
    FROM reports
    QUALIFY row_number() OVER (
        PARTITION BY table_name
        ORDER BY start_time DESC NULLS LAST, end_time DESC NULLS LAST, load_status DESC NULLS LAST,
                 error_message DESC NULLS LAST, is_new) = 1"""

STATUS_LOG_COMPACTION = f"""
    WITH {LOGS_CTE},
    counted AS (SELECT *, count(*) AS copies FROM logs GROUP BY ALL),
    judged AS (
        SELECT *, coalesce(
            load_status = 'Running' AND start_time IS NOT NULL
            AND bool_or(load_status IN ('Completed', 'Failed'))
                OVER (PARTITION BY layer, table_name, start_time), false) AS superseded
        FROM counted)
    SELECT layer, {utc_date("start_time")} AS load_day, sum(copies)::BIGINT AS rows_before,
           count(*) FILTER (NOT superseded) AS rows_after,
           count(DISTINCT table_name) FILTER (NOT superseded) AS table_count
    FROM judged GROUP BY layer, load_day"""

CHECKED_SILVER_PUBLISH = f"""
    WITH checked AS (
        SELECT {utc_date("ingested_at")} AS load_day,
               CASE WHEN reading_id IS NULL OR meter_id IS NULL THEN 'no_key'
                    WHEN NOT EXISTS (FROM bronze_meters m WHERE m.meter_id = r.meter_id)
                    THEN 'unknown_meter'
                    WHEN {parse_utc_timestamp("read_at")} IS NULL THEN 'bad_time'
                    WHEN NOT regexp_full_match(
                        coalesce(kwh, ''), ' *-?[0-9]{{1,9}}([.][0-9]{{1,3}})? *')
                    THEN 'bad_value' END AS failed
        FROM (SELECT DISTINCT * FROM bronze_readings) r)
    SELECT load_day,
           CASE WHEN 20 * count(failed) > count(*) THEN 'Failed' ELSE 'Completed'
           END AS load_status,
           count(*) AS checked_rows,
           count(*) FILTER (failed = 'no_key') AS no_key,
           count(*) FILTER (failed = 'unknown_meter') AS unknown_meter,
           count(*) FILTER (failed = 'bad_time') AS bad_time,
           count(*) FILTER (failed = 'bad_value') AS bad_value,
           CASE WHEN load_status = 'Failed' THEN 0 ELSE count(*) - count(failed)
           END AS published_rows,
           checked_rows - published_rows AS quarantined_rows
    FROM checked GROUP BY load_day"""

TRANSFORMATION_EDIT_DIFF = """
    SELECT meter_id, CASE WHEN is_known THEN 'same' ELSE 'removed' END AS difference,
           count(*) AS old_deliveries, CASE WHEN is_known THEN count(*) END AS new_deliveries
    FROM (SELECT *, meter_id IN (SELECT meter_id FROM bronze_meters) AS is_known
          FROM bronze_readings)
    GROUP BY meter_id, is_known"""
