"""DuckDB reference queries that give the expected final result of each stream in tests."""

from sluice.control.sql import LATEST_STATUS_CTE, SOURCES_CTE, utc_date
from sluice.loading.sql import MESSAGES, NAMED_LOAD_READINGS
from sluice.plans.sql import READINESS_ALL

STREAM_READINESS = READINESS_ALL

STREAM_LOAD_READINGS = NAMED_LOAD_READINGS

STREAM_RELEASE_TRIGGERS = f"""
    WITH {SOURCES_CTE},
    sized AS (SELECT *, count(*) OVER (PARTITION BY silver_table_name) AS n FROM sources),
    firsts AS (
        SELECT table_name AS bronze_table, {utc_date("end_time")} AS load_day,
               min(end_time) AS completed_at
        FROM bronze_load_status WHERE load_status = 'Completed' AND end_time IS NOT NULL
        GROUP BY ALL)
    SELECT silver_table_name, load_day, n AS sources, max(completed_at) AS released_at,
           first(bronze_table ORDER BY completed_at DESC, bronze_table) AS last_source
    FROM sized JOIN firsts USING (bronze_table)
    GROUP BY silver_table_name, load_day, n HAVING count(*) = n"""

STREAM_STATUS_INGEST = f"""
    WITH {MESSAGES}
    SELECT message_id, sent_at, table_name, load_status, start_time, end_time, error_message
    FROM messages WHERE verdict = 'accepted'"""

STREAM_LATEST_STATUS = f"""
    WITH {LATEST_STATUS_CTE},
    totals AS (
        SELECT table_name, max(end_time) FILTER (load_status = 'Completed') AS last_success,
               count(*) AS reports
        FROM bronze_load_status GROUP BY table_name)
    SELECT table_name, load_status, start_time, end_time, last_success, reports
    FROM latest JOIN totals USING (table_name)"""

STREAM_LOAD_PAIRING = """
    SELECT a.table_name, a.start_time, coalesce(r.load_status, 'Running') AS load_status, r.end_time
    FROM (SELECT DISTINCT table_name, start_time FROM bronze_load_status
          WHERE load_status = 'Running' AND start_time IS NOT NULL) a
    LEFT JOIN bronze_load_status r
      ON r.table_name = a.table_name AND r.start_time = a.start_time
     AND r.load_status IN ('Completed', 'Failed')
     AND r.end_time BETWEEN r.start_time AND r.start_time + INTERVAL 24 HOUR
    QUALIFY row_number() OVER (
        PARTITION BY a.table_name, a.start_time
        ORDER BY r.end_time DESC, r.load_status = 'Failed' DESC) = 1"""

STREAM_FAILURE_RATE = """
    WITH windows AS (
        SELECT load_status,
               to_timestamp((floor(epoch(end_time) / 900) - unnest(range(4))) * 900) AS window_start
        FROM bronze_load_status
        WHERE load_status IN ('Completed', 'Failed') AND end_time IS NOT NULL)
    SELECT window_start, count(*) AS finished, count(*) FILTER (load_status = 'Failed') AS failed,
           failed / finished AS failure_rate
    FROM windows GROUP BY window_start"""

STREAM_FAILURE_BURSTS = """
    WITH failures AS (
        SELECT table_name, end_time, count(*) AS copies,
               end_time > lag(end_time) OVER (PARTITION BY table_name ORDER BY end_time)
                          + INTERVAL 30 MINUTE AS opens
        FROM bronze_load_status WHERE load_status = 'Failed' AND end_time IS NOT NULL
        GROUP BY table_name, end_time),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY table_name ORDER BY end_time) AS burst
        FROM failures)
    SELECT table_name, min(end_time) AS burst_start, max(end_time) AS burst_end,
           sum(copies)::BIGINT AS reports
    FROM numbered GROUP BY table_name, burst HAVING count(*) > 1"""
