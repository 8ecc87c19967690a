"""DuckDB reference queries that compute the exact expected results for the lineage job tests."""

from sluice.control.sql import (
    LATEST_STATUS_CTE,
    EDGES_CTE,
    SOURCES_CTE,
    TIMED_LOADS_CTE,
)

REACHABILITY_CTE = f"""{EDGES_CTE},
    reach (node, upstream, distance) USING KEY (node, upstream) AS (
        SELECT node, upstream, 1 FROM links
        UNION ALL
        SELECT DISTINCT r.node, l.upstream, r.distance + 1
        FROM reach r JOIN links l ON l.node = r.upstream
        ANTI JOIN recurring.reach known ON known.node = r.node AND known.upstream = l.upstream)"""

_ORDERABLE_CTE = f"""{REACHABILITY_CTE},
    orderable AS (
        FROM targets
        EXCEPT
        SELECT node FROM reach WHERE upstream IN (SELECT node FROM reach WHERE node = upstream))"""

UPSTREAM_LINEAGE = f"""
    WITH RECURSIVE {REACHABILITY_CTE}
    SELECT node AS silver_table_name, upstream AS upstream_table, distance,
           upstream IN (FROM targets) AS is_target
    FROM reach WHERE node <> upstream"""

LOAD_WAVES = f"""
    WITH RECURSIVE {_ORDERABLE_CTE},
    chains (name, steps) AS (
        SELECT name, 0 FROM orderable
        UNION
        SELECT node, steps + 1 FROM chains JOIN links ON upstream = name
        WHERE node IN (FROM orderable))
    SELECT name AS silver_table_name, max(steps) AS wave
    FROM targets LEFT JOIN chains USING (name) GROUP BY name"""

CRITICAL_PATH = f"""
    WITH RECURSIVE {_ORDERABLE_CTE}, {TIMED_LOADS_CTE},
    own AS (
        SELECT name, coalesce(first(micros ORDER BY start_time DESC, end_time DESC) // 1000000, 0)
                   AS own_seconds
        FROM orderable LEFT JOIN timed ON table_name = name AND layer = 'silver' GROUP BY name),
    chains (name, spent) AS (
        FROM own
        UNION
        SELECT node, spent + own_seconds
        FROM chains JOIN links ON upstream = chains.name JOIN own ON own.name = node),
    finishes AS (SELECT name, max(spent) AS finish_seconds FROM chains GROUP BY name),
    slowest AS (
        SELECT node AS name, first(upstream ORDER BY finish_seconds DESC, upstream) AS held_up_by
        FROM links JOIN finishes ON finishes.name = upstream GROUP BY node)
    SELECT name AS silver_table_name, own_seconds, finish_seconds, held_up_by
    FROM own JOIN finishes USING (name) LEFT JOIN slowest USING (name)"""

DEPENDENCY_CYCLES = f"""
    WITH RECURSIVE {REACHABILITY_CTE}
    SELECT a.node AS silver_table_name, min(a.upstream) AS cycle_name, count(*) AS cycle_size
    FROM reach a JOIN reach b ON a.node = b.upstream AND a.upstream = b.node
    GROUP BY a.node"""

INDEPENDENT_LOAD_GROUPS = f"""
    WITH RECURSIVE {EDGES_CTE},
    neighbours AS (
        SELECT unnest([node, upstream]) AS name, unnest([upstream, node]) AS other
        FROM links WHERE upstream IN (FROM targets)),
    lowest (name, group_name) USING KEY (name) AS (
        SELECT name, name FROM targets
        UNION ALL
        SELECT n.other, min(l.group_name)
        FROM lowest l JOIN neighbours n ON n.name = l.name
        JOIN recurring.lowest known ON known.name = n.other AND l.group_name < known.group_name
        GROUP BY n.other)
    SELECT name AS silver_table_name, group_name,
           count(*) OVER (PARTITION BY group_name) AS group_size
    FROM lowest"""

TRANSITIVE_BLOCKING = f"""
    WITH RECURSIVE {REACHABILITY_CTE}, {LATEST_STATUS_CTE}
    SELECT node AS silver_table_name, count(*) AS failed_sources, min(reach.distance) AS distance,
           first(upstream ORDER BY reach.distance, upstream) AS root_cause
    FROM reach JOIN latest ON table_name = upstream AND load_status = 'Failed'
    GROUP BY node"""

IDENTICAL_DEPENDENCY_GROUPS = f"""
    WITH {SOURCES_CTE},
    source_sets AS (
        SELECT silver_table_name, list(bronze_table ORDER BY bronze_table) AS members
        FROM sources GROUP BY silver_table_name)
    SELECT silver_table_name, min(silver_table_name) OVER w AS group_name,
           count(*) OVER w AS group_size, len(members) AS sources
    FROM source_sets WINDOW w AS (PARTITION BY members) QUALIFY group_size > 1"""

SIMILAR_TARGETS = f"""
    WITH {SOURCES_CTE},
    sized AS (
        SELECT *, count(*) OVER (PARTITION BY silver_table_name) AS n FROM sources QUALIFY n >= 3)
    SELECT a.silver_table_name AS target_a, b.silver_table_name AS target_b,
           count(*) AS shared_sources, count(*) / (a.n + b.n - count(*)) AS similarity
    FROM sized a JOIN sized b
      ON a.bronze_table = b.bronze_table AND a.silver_table_name < b.silver_table_name
    GROUP BY target_a, target_b, a.n, b.n HAVING 5 * count(*) >= 4 * (a.n + b.n - count(*))"""

SOURCE_USAGE_RULES = f"""
    WITH {SOURCES_CTE},
    counted AS (SELECT *, count(*) OVER (PARTITION BY bronze_table) AS n FROM sources)
    SELECT a.bronze_table AS if_source, b.bronze_table AS then_source,
           count(*) AS targets_with_both, count(*) / a.n AS confidence,
           count(*) / a.n / (b.n / (SELECT count(DISTINCT silver_table_name) FROM sources)) AS lift
    FROM counted a JOIN counted b
      ON a.silver_table_name = b.silver_table_name AND a.bronze_table <> b.bronze_table
    GROUP BY if_source, then_source, a.n, b.n HAVING count(*) >= 3 AND 4 * count(*) >= 3 * a.n"""
