"""Validate column lineage against manually traced cases and by executing the configured SQL."""

import re

import duckdb
import pytest

from sluice.control.sql import CURRENT_CONFIG_CTE
from sluice.lineage.columns import build_column_lineage
from sluice.lineage.jobs import sql_column_lineage
from sluice.schemas import CONFIG
from tests.support import create_df, rows, fetch_sql_rows

# Expected lineage for each statement, formatted as "silver_column derivation table.column".
CASES = {
    "INSERT OVERWRITE TABLE silver.`it's` "
    "SELECT a.x, B.y AS z FROM bronze.t a JOIN bronze.`ü v` b": [
        "x copy t.x",
        "z copy ü v.y",
    ],
    "select distinct x total, `odd, name` from bronze.t where y > 1;": [
        "total copy t.x",
        "odd, name copy t.odd, name",
    ],
    "SELECT coalesce(a.x, round(b.y, 2)) AS v, 'a, from b' AS w FROM t AS a, u b": [
        "v expression t.x",
        "v expression u.y",
        "w constant None.None",
    ],
    "SELECT CASE WHEN x IS NULL THEN y ELSE 1e3 END z, CAST(n AS decimal(9, 2)) AS m FROM t": [
        "z expression t.x",
        "z expression t.y",
        "m expression t.n",
    ],
    "SELECT extract(YEAR FROM d) AS y, d + INTERVAL 1 DAY AS e, a AND b, count(*) n FROM t": [
        "y expression t.d",
        "e expression t.d",
        "None expression t.a",
        "None expression t.b",
        "n constant None.None",
    ],
    "-- don't SELECT y\nSELECT /* FROM u, */ x FROM t": ["x copy t.x"],
    "SELECT bronze.t.x, t.address.city, address.zip FROM bronze.t": [
        "x copy t.x",
        "city copy t.address",
        "zip copy t.address",
    ],
    "SELECT x FROM t LEFT JOIN u ON t.k = u.k": ["x copy t.x ?", "x copy u.x ?"],
    "SELECT b.*, 1 AS one FROM t a JOIN u b USING (k)": [
        "* star u.*",
        "one constant None.None",
    ],
    "CREATE TABLE s AS SELECT * FROM t JOIN u USING (k)": ["* star t.*", "* star u.*"],
    "INSERT INTO s (p, q) SELECT x, y FROM t": ["p copy t.x", "q copy t.y"],
    "SELECT x AS v FROM t UNION ALL SELECT y FROM u": ["v copy t.x", "v copy u.y"],
    "SELECT x FROM (SELECT y AS x FROM bronze.t) q": ["x copy t.y"],
    "SELECT q.x + 1 AS v FROM (SELECT x, z FROM (SELECT a * b AS X, c z FROM t)) AS q": [
        "v expression t.a",
        "v expression t.b",
    ],
    "WITH t AS (SELECT y AS x FROM t), u AS (SELECT x AS z FROM t) SELECT z FROM U": [
        "z copy t.y"
    ],
    "WITH a AS (SELECT x FROM b), b AS (SELECT y AS x FROM a) SELECT x FROM a": [
        "x copy b.x"
    ],
    "WITH t AS (SELECT 1 AS x) SELECT x FROM bronze.t": ["x copy t.x"],
    "INSERT INTO s (p) WITH a AS (SELECT x FROM t UNION SELECT y FROM u) SELECT x FROM a": [
        "p copy t.x",
        "p copy u.y",
    ],
    "SELECT x, n FROM (SELECT *, rank() OVER (ORDER BY d) AS n FROM t) WHERE n = 1": [
        "x copy t.x",
        "n expression t.d",
    ],
    "SELECT x FROM (SELECT * FROM t JOIN u USING (k))": [
        "x copy t.x ?",
        "x copy u.x ?",
    ],
    "SELECT x FROM (SELECT t.*, u.y FROM t JOIN u USING (k))": ["x copy t.x"],
    "CREATE TABLE s AS (SELECT x AS a, 1 AS b FROM t)": [
        "a copy t.x",
        "b constant None.None",
    ],
    "SELECT x, (SELECT max(y) FROM u) AS top FROM t WHERE EXISTS (SELECT z FROM w)": [
        "x copy t.x",
        "top expression u.y",
    ],
    "SELECT a FROM (SELECT x FROM t) q (a)": ["None unresolved t.None ?"],
    "WITH RECURSIVE r AS (SELECT n FROM r) SELECT n FROM r": [
        "None unresolved r.None ?"
    ],
    "SELECT sum(x FROM t": ["None unresolved t.None ?"],
    "": ["None unresolved None.None ?"],
    "SELECT": ["None unresolved None.None ?"],
    "SELECT a IS DISTINCT FROM b AS d, c FROM bronze.t": [
        "d expression t.a",
        "d expression t.b",
        "c copy t.c",
    ],
    "SELECT timestampdiff(HOUR, a, b) AS v FROM t": [
        "v expression t.a",
        "v expression t.b",
    ],
    "SELECT a::int AS v, trim(BOTH 'x' FROM b) w FROM t": [
        "v expression t.a",
        "w expression t.b",
    ],
    "SELECT percentile_cont(0.5) WITHIN GROUP (ORDER BY a) v FROM t": [
        "v expression t.a"
    ],
    "SELECT sum(a) FILTER (WHERE b) AS v FROM t": [
        "v expression t.a",
        "v expression t.b",
    ],
    f"SELECT {'abs(' * 50}a{')' * 50} AS v, b FROM t": [
        "v expression t.a",
        "b copy t.b",
    ],
    f"SELECT a FROM {'(SELECT a FROM ' * 14}t{')' * 14}": ["a copy t.a"],
    "SELECT x FROM (SELECT x FROM t) a JOIN (SELECT y FROM u) b": ["x copy t.x ?"],
    "SELECT z FROM (SELECT x FROM t) a JOIN (SELECT y FROM u) b": [
        "z unresolved None.None ?"
    ],
    "SELECT x + col AS v FROM (SELECT x, explode(m) FROM t)": [
        "v unresolved None.None",
        "v expression t.x",
    ],
    "SELECT v.x FROM bronze.t JOIN bronze.u ON t.k = u.k, bronze.v": ["x copy v.x"],
    "SELECT a.x, w.y FROM t JOIN u USING (k, j), v a, w": ["x copy v.x", "y copy w.y"],
    "SELECT q.x FROM t JOIN u ON t.k = nvl(u.k, u.j), (SELECT y AS x FROM v) q": [
        "x copy v.y"
    ],
    "SELECT x FROM t JOIN u ON t.k = u.k GROUP BY x, y": [
        "x copy t.x ?",
        "x copy u.x ?",
    ],
    "CREATE TABLE s USING parquet AS "
    "WITH a AS (SELECT x FROM t), b AS (SELECT x FROM u) SELECT x FROM a": [
        "x copy t.x"
    ],
    "SELECT sum(a) OVER w FROM t WINDOW w AS (PARTITION BY k)": [
        "None unresolved t.None ?"
    ],
    "SELECT k, v FROM (SELECT explode(m) AS (k, v) FROM t) s": [
        "None unresolved t.None ?"
    ],
    "SELECT a COLLATE UNICODE AS v FROM t": ["None unresolved t.None ?"],
    "SELECT overlay(a PLACING b FROM 2) AS v FROM t": ["None unresolved t.None ?"],
    "SELECT datediff(DAY, a, b) AS v FROM t": ["None unresolved t.None ?"],
    "SELECT a FROM t q (a, b)": ["None unresolved t.None ?"],
}


@pytest.fixture(scope="module")
def traced(spark):
    return rows(
        build_column_lineage(
            create_df(spark, CONFIG, [(sql, None, "SQL", sql) for sql in CASES])
        )
    )


@pytest.mark.parametrize("statement", CASES)
def test_lineage_matches_manually_traced_cases(traced, statement):
    actual = [
        f"{silver_column} {derivation} {table}.{column}{' ?' * is_ambiguous}"
        for target, _, silver_column, _, table, column, derivation, is_ambiguous in traced
        if target == statement
    ]
    assert actual == CASES[statement]


def test_parses_long_statement_without_truncation(spark):
    select_list = ", ".join(f"trim(t{n}.c) AS c{n}" for n in range(1500))
    joins = " ".join(f"JOIN bronze.b{n} t{n} ON t{n}.k = t0.k" for n in range(1, 1500))
    statement = (
        f"SELECT '{'x' * 50_000}' AS note, {select_list} FROM bronze.b0 t0 {joins}"
    )
    lineage_df = build_column_lineage(
        create_df(spark, CONFIG, [("s", None, "SQL", statement)])
    )
    assert rows(lineage_df, "select_position", "source_table")[1:] == [
        (n + 2, f"b{n}") for n in range(1500)
    ]


def test_lineage_matches_output_of_configured_statements(spark, data_dir):
    """Run each statement on single-row tables whose values name their source table and column."""
    config_query = f"""
        WITH {CURRENT_CONFIG_CTE} SELECT silver_table_name, transformation_logic
        FROM current_config WHERE transformation_logic_type = 'SQL'"""
    expected = []
    with duckdb.connect() as connection:
        connection.execute("PRAGMA disable_optimizer")
        for target, statement in fetch_sql_rows(data_dir, config_query):
            query = re.sub(
                r"ON \S+ = \S+", "ON true", statement[statement.index("SELECT") :]
            )
            columns = set(re.findall(r"\bt\d+\.(\w+)", query))
            values = ", ".join(rf"'\1.{column}' AS {column}" for column in columns)
            stubbed_query = re.sub(
                r"(?i)bronze\.`?([\w']+)`?", f"(SELECT {values})", query
            )
            result = connection.execute(stubbed_query)
            outputs = zip(
                (column[0] for column in result.description), result.fetchone()
            )
            expected += [
                (target, n, c, *v.split(".")) for n, (c, v) in enumerate(outputs, 1)
            ]
    lineage_df = sql_column_lineage(spark, data_dir)
    assert (
        rows(lineage_df.drop("source_schema", "derivation", "is_ambiguous")) == expected
    )
