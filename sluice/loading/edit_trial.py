"""Compare an edited transformation with its previous version, without loading either."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from sluice.control.config import SQL, get_current_transformations
from sluice.operators.joins import union_all


def get_last_sql_edit(config: DataFrame, target: str) -> tuple[str, str]:
    """Return the target's SQL before and after the last edit that changed its logic."""
    target_config = config.filter(F.col("silver_table_name") == target)
    current = get_current_transformations(target_config).first()
    has_different_logic = F.col("transformation_logic") != (
        current and current.transformation_logic
    )
    previous = get_current_transformations(
        target_config.filter(has_different_logic)
    ).first()
    if previous is None:
        raise LookupError(f"{target!r} does not have two versions of its logic")
    if {previous.transformation_logic_type, current.transformation_logic_type} != {SQL}:
        raise ValueError("Only SQL can be tried without writing anything")
    return previous.transformation_logic, current.transformation_logic


def _get_column_types(df: DataFrame) -> dict[str, DataType]:
    return {field.name.lower(): field.dataType for field in df.schema.toNullable()}


def describe_schema_changes(old_df: DataFrame, new_df: DataFrame) -> list[str]:
    """Describe each column that was added, dropped or changed type in ``new_df``."""
    old_types, new_types = (
        {n: t.simpleString() for n, t in _get_column_types(df).items()}
        for df in (old_df, new_df)
    )
    changed_columns = (
        name
        for name in old_types
        if new_types.get(name, old_types[name]) != old_types[name]
    )
    return [
        *(
            f"adds {name} {new_types[name]}"
            for name in new_types
            if name not in old_types
        ),
        *(
            f"drops {name} {old_types[name]}"
            for name in old_types
            if name not in new_types
        ),
        *(
            f"turns {name} from {old_types[name]} into {new_types[name]}"
            for name in changed_columns
        ),
    ]


def diff_rows(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Classify the row for each key as 'added', 'removed', 'changed' or 'same'.

    Only non-key columns in both inputs are compared, and each is returned as ``old_<name>`` and
    ``new_<name>``. Comparisons are null-safe, including on keys. Numeric columns are compared by
    value; other columns whose type changed are compared as strings. Duplicate keys in either
    input raise an error.
    """
    old_types = _get_column_types(old_df.drop(*keys))
    new_types = _get_column_types(new_df.drop(*keys))
    common_columns = [name for name in old_types if name in new_types]
    sides = {"old": old_df, "new": new_df}

    def get_unique_row(side: str) -> Column:
        duplicate_key_error = F.raise_error(
            f"The {side} result has several rows for one {', '.join(keys)}"
        )
        return F.when(F.count(side) > 1, duplicate_key_error).otherwise(
            F.first(side, ignorenulls=True)
        )

    def is_equal(name: str) -> Column:
        types = (old_types[name], new_types[name])
        values = [F.col(side)[name] for side in sides]
        is_comparable = types[0] == types[1] or all(
            isinstance(t, NumericType) for t in types
        )
        old_value, new_value = (
            values if is_comparable else (value.cast("string") for value in values)
        )
        return old_value.eqNullSafe(new_value)

    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(reduce(and_, map(is_equal, common_columns), F.lit(True)), "same")
        .otherwise("changed")
    )
    side_dfs = (
        df.select(*keys, F.struct(*common_columns).alias(side))
        for side, df in sides.items()
    )
    return (
        union_all(side_dfs)
        .groupBy(*keys)
        .agg(*(get_unique_row(side).alias(side) for side in sides))
        .select(
            *keys,
            change_type.alias("difference"),
            *(
                F.col(side)[name].alias(f"{side}_{name}")
                for name in common_columns
                for side in sides
            ),
        )
    )
