"""DuckDB reference queries that give the exact expected results for the monitoring job tests."""

from sluice.control.sql import LOGS_CTE, SOURCES_CTE, TIMED_LOADS_CTE, utc_date

_AS_OF = "TIMESTAMPTZ '2025-05-01 00:00:00+00'"

DAILY_LOAD_SUMMARY = f"""
    WITH {LOGS_CTE}
    SELECT CASE grouping(layer, load_day) WHEN 0 THEN 'day' WHEN 1 THEN 'layer' ELSE 'all'
           END AS grain,
           layer, load_day, count(*) AS reports,
           count(*) FILTER (load_status = 'Completed') AS completed,
           count(*) FILTER (load_status = 'Failed') AS failed,
           count(DISTINCT table_name) AS table_count,
           failed / nullif(completed + failed, 0) AS failure_rate
    FROM (SELECT DISTINCT *, {utc_date("start_time")} AS load_day FROM logs)
    GROUP BY ROLLUP (layer, load_day)"""

OWNER_SCORECARD = f"""
    WITH owners AS (
        SELECT silver_table_name AS table_name, nullif(lower(trim(owner_team, ' ')), '') AS team
        FROM silver_config
        QUALIFY row_number() OVER (
            PARTITION BY silver_table_name
            ORDER BY updated_at DESC NULLS LAST, owner_team DESC NULLS LAST) = 1)
    SELECT coalesce(team, '(unowned)') AS owner_team,
           date_trunc('week', {utc_date("start_time")})::DATE AS week_start,
           count(*) AS runs, count(DISTINCT table_name) AS table_count,
           count(*) FILTER (load_status = 'Completed') AS completed,
           count(*) FILTER (load_status = 'Failed' AND error_message =
                            'Silver Table dependencies are not completed') AS gate_failures,
           count(*) FILTER (load_status = 'Failed') - gate_failures AS other_failures,
           completed / runs AS success_rate
    FROM (SELECT DISTINCT * FROM silver_load_status WHERE start_time IS NOT NULL)
    LEFT JOIN owners USING (table_name)
    GROUP BY 1, 2"""

LOAD_DURATION_STATS = f"""
    WITH {TIMED_LOADS_CTE},
    sorted AS (
        SELECT layer, table_name, count(*) AS loads, list(micros / 1e6 ORDER BY micros) AS times,
               count(*) FILTER (micros > 1000e6) AS over_timeout
        FROM timed GROUP BY layer, table_name)
    SELECT layer, table_name, loads, list_avg(times) AS mean_seconds,
           times[(loads + 1) // 2] AS median_seconds,
           times[(95 * loads + 99) // 100] AS p95_seconds, times[loads] AS max_seconds, over_timeout
    FROM sorted"""

SLOW_LOAD_ALERTS = f"""
    WITH {TIMED_LOADS_CTE}
    SELECT table_name, start_time, end_time, micros / 1e6 AS duration_seconds,
           avg(micros) OVER w / 1e6 AS baseline_seconds
    FROM timed WHERE layer = 'bronze'
    WINDOW w AS (PARTITION BY table_name ORDER BY start_time, end_time
                 ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER w >= 5 AND micros * count(*) OVER w > 3 * sum(micros) OVER w"""

ERROR_SIGNATURES = f"""
    WITH {LOGS_CTE},
    masked AS (
        SELECT DISTINCT *,
               regexp_replace(lower(split_part(error_message, chr(10), 1)), '[0-9]+', '#', 'g')
                   AS headline
        FROM logs WHERE load_status = 'Failed')
    SELECT layer,
           coalesce(nullif(trim(regexp_replace(headline, ' +', ' ', 'g'), ' '), ''), '(none)')
               AS signature,
           count(*) AS failures, count(DISTINCT table_name) AS table_count,
           min(start_time) AS first_seen, max(start_time) AS last_seen
    FROM masked GROUP BY layer, signature"""

OUTAGE_EPISODES = """
    WITH results AS (
        SELECT table_name, end_time, bool_or(load_status = 'Failed') AS failed
        FROM bronze_load_status
        WHERE load_status IN ('Completed', 'Failed') AND end_time IS NOT NULL GROUP BY ALL),
    followed AS (
        SELECT *, min(end_time) FILTER (NOT failed)
                  OVER (PARTITION BY table_name ORDER BY end_time DESC) AS recovered_at
        FROM results)
    SELECT table_name, min(end_time) AS failed_at, count(*) AS failures, recovered_at,
           (epoch_us(recovered_at) - epoch_us(failed_at)) / 1e6 AS outage_seconds
    FROM followed WHERE failed GROUP BY table_name, recovered_at"""

STUCK_LOADS = f"""
    WITH loads AS (
        SELECT table_name, start_time, epoch_us({_AS_OF}) - epoch_us(start_time) AS micros,
               bool_and(load_status IS NOT DISTINCT FROM 'Running') AS only_running,
               lead(start_time) OVER (PARTITION BY table_name ORDER BY start_time) AS next_start
        FROM bronze_load_status WHERE start_time IS NOT NULL GROUP BY table_name, start_time)
    SELECT table_name, start_time, micros // 1000000 AS age_seconds, next_start
    FROM loads WHERE only_running AND micros > 3600e6"""

MISSED_LOAD_GAPS = f"""
    WITH gaps AS (
        SELECT table_name, start_time AS gap_start,
               lead(start_time) OVER (PARTITION BY table_name ORDER BY start_time) AS gap_end,
               epoch_us(coalesce(gap_end, {_AS_OF})) - epoch_us(start_time) AS micros
        FROM (SELECT DISTINCT table_name, start_time FROM bronze_load_status)
        WHERE start_time IS NOT NULL),
    rhythms AS (
        SELECT table_name, list(micros ORDER BY micros)[(count(*) + 1) // 2] AS usual
        FROM gaps WHERE gap_end IS NOT NULL GROUP BY table_name HAVING count(*) >= 5)
    SELECT table_name, gap_start, gap_end, micros / 1e6 AS gap_seconds, usual / 1e6 AS usual_seconds
    FROM gaps JOIN rhythms USING (table_name)
    WHERE micros >= 3600e6 AND 2 * micros > 5 * usual"""

OVERLAPPING_LOADS = """
    WITH runs AS (
        SELECT DISTINCT table_name, start_time, end_time
        FROM silver_load_status WHERE end_time > start_time)
    SELECT a.table_name, a.start_time, a.end_time, count(*) - 1 AS overlapping_runs
    FROM runs a JOIN runs b
      ON a.table_name = b.table_name AND a.start_time < b.end_time AND b.start_time < a.end_time
    GROUP BY ALL HAVING count(*) > 1"""

LOAD_CONCURRENCY_PEAKS = f"""
    WITH {LOGS_CTE},
    loads AS (
        SELECT DISTINCT layer, table_name, start_time, end_time
        FROM logs WHERE end_time > start_time),
    moments AS (
        SELECT layer, moment, step, sum(step) OVER (PARTITION BY layer ORDER BY moment) AS active
        FROM (SELECT layer, start_time AS moment, 1 AS step FROM loads
              UNION ALL SELECT layer, end_time, -1 FROM loads))
    SELECT layer, to_timestamp(floor(epoch(moment) / 3600) * 3600) AS hour_start,
           count(*) AS loads_started, max(active)::BIGINT AS peak_active,
           first(moment ORDER BY active DESC, moment) AS peak_at
    FROM moments WHERE step = 1 GROUP BY layer, hour_start"""

SOURCE_AVAILABILITY = f"""
    WITH states AS (
        SELECT table_name, end_time, max(load_status) IS DISTINCT FROM 'Completed' AS down
        FROM bronze_load_status WHERE end_time < {_AS_OF} GROUP BY ALL),
    spans AS (
        SELECT *, lag(down, 1, false) OVER w AS was_down,
               epoch_us(lead(end_time, 1, {_AS_OF}) OVER w) - epoch_us(end_time) AS micros
        FROM states WINDOW w AS (PARTITION BY table_name ORDER BY end_time))
    SELECT table_name AS bronze_table, min(end_time) AS first_result,
           count(*) FILTER (down AND NOT was_down) AS outages,
           sum(if(down, micros, 0)) / 1e6 AS down_seconds,
           sum(if(down, 0, micros)) / sum(micros) AS availability,
           arg_max(down, end_time) AS is_down
    FROM spans GROUP BY table_name"""

SILVER_FRESHNESS = f"""
    WITH {SOURCES_CTE},
    successes AS (
        SELECT table_name AS silver_table_name, max(start_time) AS last_success
        FROM silver_load_status WHERE load_status = 'Completed' AND start_time <= {_AS_OF}
        GROUP BY ALL),
    loads AS (
        SELECT DISTINCT table_name, end_time
        FROM bronze_load_status WHERE load_status = 'Completed' AND end_time <= {_AS_OF})
    SELECT silver_table_name, last_success, count(DISTINCT table_name) AS changed_sources,
           count(end_time) AS pending_loads,
           coalesce(epoch_us({_AS_OF}) - epoch_us(min(end_time)), 0) / 1e6 AS lag_seconds
    FROM sources LEFT JOIN successes USING (silver_table_name)
    LEFT JOIN loads ON table_name = bronze_table AND end_time > coalesce(last_success, '-infinity')
    GROUP BY silver_table_name, last_success"""
