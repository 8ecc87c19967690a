"""Column lineage: map each column of a SQL-built target to its bronze source columns.

Each statement and subquery is a query block. Every select item produces lineage edges to the
columns it references. Edges that point to another block are joined to that block's edges
repeatedly, until all of them resolve to a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.control.config import get_current_statements
from sluice.lineage import sql_text
from sluice.operators.joins import union_all
from sluice.scratch import materialize
from sluice.session import get_shuffle_partitions

COLUMNS = [
    "silver_table_name",
    "select_position",
    "silver_column",
    "source_schema",
    "source_table",
    "source_column",
    "derivation",
    "is_ambiguous",
]


def build_column_lineage(config: DataFrame) -> DataFrame:
    """Return one row per select item and source column for each target's current statement.

    ``derivation`` is 'copy', 'expression', 'constant' (no source column) or 'star' (all columns of
    the table). An unqualified column in a join is listed under every candidate table, with
    ``is_ambiguous`` set. Statements with unsupported syntax, such as MERGE, PIVOT or lambdas,
    produce 'unresolved' rows with table-level lineage only. A select item is also 'unresolved' if
    it references a column that cannot be found in its subquery.
    """
    # Regex matching is expensive for its input size, so repartition to prevent coalescing.
    cleaned_sql = (
        get_current_statements(config)
        .select("silver_table_name", sql_text.bare("statement").alias("text"))
        .repartition(get_shuffle_partitions(config.sparkSession), "silver_table_name")
    )
    is_supported = F.forall(F.flatten("blocks.selects"), sql_text.is_plain)
    statements = materialize(
        cleaned_sql.withColumn("blocks", sql_text.blocks(F.col("text"))).withColumn(
            "is_plain", is_supported
        )
    )
    edges = materialize(_links(_explode_select_items(statements.filter("is_plain"))))
    unresolved = _build_table_level_lineage(statements.filter("NOT is_plain"))
    # Drop candidate subqueries that lack the column, unless every candidate lacks it.
    is_unmatched = (F.col("derivation") == "unresolved") & F.col("is_ambiguous")
    reference_window = Window.partitionBy(
        "silver_table_name", "select_position", "mention"
    )
    resolved = (
        _resolve_lineage(edges)
        .withColumn(
            "counts", ~is_unmatched | F.bool_and(is_unmatched).over(reference_window)
        )
        .filter("counts")
    )
    return union_all([resolved, unresolved]).select(*COLUMNS).distinct()


def _build_table_level_lineage(statements: DataFrame) -> DataFrame:
    return statements.withColumn(
        "source", F.explode_outer(sql_text.tables(F.col("text")))
    ).select(
        "silver_table_name",
        F.col("source.schema").alias("source_schema"),
        F.col("source.table").alias("source_table"),
        F.lit("unresolved").alias("derivation"),
        F.lit(True).alias("is_ambiguous"),
    )


def _explode_select_items(statements: DataFrame) -> DataFrame:
    """Return one row per block and select item, with its position, name, expression and tables."""
    select = F.col("select")
    name = F.get("names", "offset")
    ctes = F.flatten(F.transform(F.flatten("blocks.selects"), sql_text.named_blocks))
    tables = F.transform(
        sql_text.tables(sql_text.strip_select_list(select)),
        lambda table: table.withField("block", _resolve_block(table)),
    )
    return (
        statements.select("silver_table_name", "blocks", ctes.alias("defined"))
        .select(
            "silver_table_name",
            "defined",
            F.posexplode("blocks").alias("place", "block"),
        )
        # A UNION takes its column names from the first SELECT.
        .withColumn("names", sql_text.extract_output_names(F.col("block.selects")[0]))
        .withColumn("select", F.explode("block.selects"))
        .withColumn("tables", tables)
        .select("*", F.posexplode(sql_text.items(select)).alias("offset", "item"))
        .select(
            "silver_table_name",
            F.when(F.col("place") > 0, F.col("block.number")).alias("block"),
            (F.col("offset") + 1).alias("select_position"),
            name.alias("silver_column"),
            sql_text.strip_alias("item").alias("expression"),
            F.when(name == "*", F.transform("names", lambda n: F.lower(n))).alias(
                "beside_star"
            ),
            "tables",
        )
    )


def _resolve_block(table: Column) -> Column:
    """Resolve a table reference to a block number: a subquery or the last CTE with that name."""
    visible_ctes = F.filter(
        "defined",
        lambda cte: (cte["name"] == F.lower(table["table"]))
        & (cte["number"] < F.col("block.number")),
    )
    cte_block = F.when(table["schema"].isNull(), F.array_max(visible_ctes["number"]))
    return F.coalesce(sql_text.parse_block_number(table["table"]), cte_block)


def _links(items: DataFrame) -> DataFrame:
    """Build one lineage edge per select item, referenced column and candidate table."""
    expression = F.col("expression")
    path = F.col("path")
    tables = F.col("tables")
    is_star = sql_text.is_star(expression)
    # A scalar subquery propagates the lineage of everything it selects.
    scalar = F.col("scalar_block")
    # References are column, alias.column or schema.table.column, optionally with nested fields.
    qualifiers = F.transform(
        F.slice(path, 1, F.size(path) - 1), lambda name: F.lower(name)
    )
    qualified_table = F.get(
        F.filter(tables, lambda table: F.array_contains("qualifiers", table["alias"])),
        0,
    )
    offset = F.coalesce(F.array_position("qualifiers", F.col("owner.alias")), F.lit(0))
    column = F.when(scalar.isNull(), F.get(path, offset.cast("int"))).otherwise("*")
    is_unqualified = F.isnull("owner") & path.isNotNull() & scalar.isNull()
    candidates = _if_else(is_unqualified, tables, F.array("owner"))
    star_count = F.size(F.filter("beside_star", lambda name: name == "*"))
    derivation = (
        F.when(is_star, "star")
        .when(F.isnull("mention"), "constant")
        .when((F.col("mention") == expression) & scalar.isNull(), "copy")
        .otherwise("expression")
    )
    return (
        items.withColumn(
            "mention", F.explode_outer(sql_text.extract_column_references(expression))
        )
        .withColumn("path", sql_text.extract_identifiers(F.col("mention")))
        .withColumn("qualifiers", qualifiers)
        .withColumns(
            {
                "owner": qualified_table,
                "scalar_block": sql_text.parse_block_number(F.col("mention")),
            }
        )
        .withColumn("source", F.explode_outer(candidates))
        .select(
            "silver_table_name",
            "block",
            "select_position",
            F.when(is_star, "*")
            .otherwise(F.col("silver_column"))
            .alias("silver_column"),
            F.coalesce(scalar, "source.block").alias("source_block"),
            F.col("source.schema").alias("source_schema"),
            F.col("source.table").alias("source_table"),
            column.alias("source_column"),
            derivation.alias("derivation"),
            (~is_star & (F.size(candidates) > 1)).alias("is_ambiguous"),
            (F.greatest(F.size(candidates), star_count) > 1).alias("has_rival_star"),
            "beside_star",
            "mention",
        )
    )


def _resolve_lineage(edges: DataFrame) -> DataFrame:
    """Iteratively resolve top-level lineage edges through the query blocks they reference."""
    resolved = []
    frontier = edges.filter(F.isnull("block"))
    while True:
        resolved.append(frontier.filter(F.isnull("source_block")))
        pending = frontier.filter(F.isnotnull("source_block"))
        if pending.isEmpty():
            return union_all(resolved)
        frontier = materialize(_resolve_next_level(pending, edges))


def _resolve_next_level(pending: DataFrame, edges: DataFrame) -> DataFrame:
    inner = F.col("inner")
    source_col = F.col("source_column")
    derivation = F.col("derivation")
    in_source_block = (inner["silver_table_name"] == F.col("silver_table_name")) & (
        inner["block"] == F.col("source_block")
    )
    # A star only matches columns that are not explicitly named in the same select list.
    is_named = F.array_contains(inner["beside_star"], F.lower(source_col)).eqNullSafe(
        True
    )
    matches_star = (inner["derivation"] == "star") & ~is_named
    matches = (
        (source_col == "*")
        | (F.lower(inner["silver_column"]) == F.lower(source_col))
        | matches_star
    )
    expands_star = (derivation == "star") & inner.isNotNull()
    derivation = _if_else(inner.isNull(), F.lit("unresolved"), derivation)
    inherits_derivation = expands_star | inner["derivation"].isin(
        "expression", "constant"
    )
    is_ambiguous_star = matches_star & (source_col != "*") & inner["has_rival_star"]
    is_inner_ambiguous = (inner["is_ambiguous"] | is_ambiguous_star).eqNullSafe(True)
    return (
        pending.join(
            edges.select(F.struct("*").alias("inner")),
            in_source_block & matches,
            "left",
        )
        .withColumns(
            {
                "silver_column": _if_else(
                    expands_star, inner["silver_column"], F.col("silver_column")
                ),
                "source_block": inner["source_block"],
                "source_schema": inner["source_schema"],
                "source_table": inner["source_table"],
                "source_column": _if_else(
                    matches_star, source_col, inner["source_column"]
                ),
                "derivation": _if_else(
                    inherits_derivation, inner["derivation"], derivation
                ),
                "is_ambiguous": F.col("is_ambiguous") | is_inner_ambiguous,
            }
        )
        .select(*COLUMNS, "source_block", "mention")
        .distinct()
    )


def _if_else(condition: Column, if_true: Column, if_false: Column) -> Column:
    return F.when(condition, if_true).otherwise(if_false)
