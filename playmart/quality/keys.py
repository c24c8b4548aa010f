"""Checks for declared constraints. NOT NULL is enforced on write, but primary and foreign keys are not enforced."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from playmart.operators.frames import literal_rows, union_all
from playmart.operators.joins import lookup_join
from playmart.warehouse import (
    MissingRequiredValue,
    Table,
    TableSpec,
    Warehouse,
    commit_in_order,
)


def try_append(
    table: Table, df: DataFrame, timed_like: DataFrame | None = None
) -> DataFrame:
    """Try to append `df` without quarantining any rows, and report null violations per required column.

    If `df` is expensive to compute and the table is sorted by time, `timed_like` can supply a cheaper
    DataFrame with a similar time distribution.
    """
    try:
        commit_in_order(table.appending(df).timed_like(timed_like))
        input_count, violations = table.commits.latest().added_rows, {}
    except MissingRequiredValue as error:
        input_count, violations = error.rows_offered, error.violations
    stored_count = table.read().count()
    report = [
        (table.spec.name, name, input_count, violations.get(name, 0), stored_count)
        for name in table.spec.required
    ]
    ddl = "table_name string, column_name string, rows_offered bigint, violations bigint, rows_stored bigint"
    return literal_rows(table.spark, report, ddl)


def find_duplicate_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the primary key values that appear in more than one row."""
    key_value = concat_ws(",", *(col(name).cast("string") for name in spec.primary_key))
    return (
        df.groupBy(*spec.primary_key)
        .agg(count("*").alias("row_count"))
        .filter("row_count > 1")
        .select(
            lit(spec.name).alias("table_name"),
            key_value.alias("key_value"),
            "row_count",
        )
    )


def find_orphan_keys(songplays: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return the fact table's foreign key values missing from a dimension, with their first and last play times."""
    time_bounds = (
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )
    fact_keys = (
        songplays.filter(isnotnull(key))
        .groupBy(key)
        .agg(count("*").alias("fact_rows"), *time_bounds)
    )
    key_columns = (
        lit(key).alias("column_name"),
        col(key).cast("string").alias("key_value"),
    )
    orphan_keys = fact_keys.join(dimension.select(key).distinct(), key, "anti")
    return orphan_keys.select(*key_columns, "fact_rows", "first_start", "last_start")


def star_fanout(
    songplays: DataFrame, dimensions: Sequence[tuple[DataFrame, TableSpec]]
) -> DataFrame:
    """Compute the join fan-out for each dimension and for all combined, without materializing the joined rows."""
    match_counts = songplays.select(*(spec.primary_key[0] for _, spec in dimensions))
    for dimension_df, spec in dimensions:
        key_counts = dimension_df.groupBy(*spec.primary_key).agg(
            count("*").alias(spec.name)
        )
        match_counts = lookup_join(match_counts, key_counts, spec.primary_key, "left")
    factors = {spec.name: zeroifnull(spec.name) for _, spec in dimensions}
    factors["all"] = math.prod(factors.values())

    def summarize_fanout(name: str, factor: Column) -> Column:
        return struct(
            lit(name).alias("dimension"),
            count("*").alias("fact_rows"),
            zeroifnull(F.sum(factor)).alias("joined_rows"),
            count_if(factor == 0).alias("lost_rows"),
            count_if(factor > 1).alias("multiplied_rows"),
        )

    summaries = array(
        *(summarize_fanout(name, factor) for name, factor in factors.items())
    )
    return match_counts.agg(summaries.alias("summaries")).select(inline("summaries"))


def constraint_report(warehouse: Warehouse) -> DataFrame:
    """Count the rows that violate each constraint in the stored table metadata.

    A row violates a primary key if another row has the same key. It violates a foreign key if its value is
    non-null and missing from the referenced table.
    """
    tables = warehouse.tables()
    ddl = "table_name string, constraint string, column_names string, violating_rows bigint"
    reports = [literal_rows(warehouse.spark, [], ddl)]
    reports += [
        _check_not_null_constraints(table)
        for table in tables.values()
        if table.spec.required
    ]
    reports += [
        _check_key_constraints(tables, keys) for keys in _group_keys_by_type(tables)
    ]
    return union_all(reports).coalesce(1).sortWithinPartitions("table_name")


class _KeyConstraint(NamedTuple):
    """Key columns of the `holder` table: its primary key, the target of a foreign key in `referrer`, or both."""

    columns: tuple[str, ...]
    holder: str
    referrer: str | None
    is_primary: bool


def _group_keys_by_type(tables: Mapping[str, Table]) -> list[list[_KeyConstraint]]:
    """Pair foreign keys with the primary keys they reference, and group keys by data type so they can be unioned."""
    unpaired_pks = {
        name: table.spec.primary_key
        for name, table in tables.items()
        if table.spec.primary_key
    }
    keys = []
    for name, table in tables.items():
        for column, target in table.spec.foreign_keys.items():
            if is_primary := unpaired_pks.get(target) == (column,):
                del unpaired_pks[target]
            keys.append(_KeyConstraint((column,), target, name, is_primary))
    keys += [
        _KeyConstraint(columns, name, None, True)
        for name, columns in unpaired_pks.items()
    ]

    keys_by_type = defaultdict(list)
    for key in keys:
        specs = [
            tables[name].spec for name in (key.holder, key.referrer) if name in tables
        ]
        keys_by_type[
            frozenset(
                tuple(spec.columns[name] for name in key.columns) for spec in specs
            )
        ].append(key)
    return list(keys_by_type.values())


def _check_key_constraints(
    tables: Mapping[str, Table], keys: Sequence[_KeyConstraint]
) -> DataFrame:
    """Check keys of the same type by counting each value's occurrences and references, scanning each table once."""

    def build_key_struct(
        table_name: str, key_index: int, key: _KeyConstraint
    ) -> Column:
        values = (
            col(name).alias(f"value_{position}")
            for position, name in enumerate(key.columns)
        )
        role_flags = lit(table_name == key.holder).alias("held"), lit(
            table_name == key.referrer
        ).alias("used")
        return struct(lit(key_index).alias("key"), *values, *role_flags)

    scans = []
    for name, table in tables.items():
        if key_structs := [
            build_key_struct(name, i, key)
            for i, key in enumerate(keys)
            if name in (key.holder, key.referrer)
        ]:
            scans.append(table.read().select(inline(array(*key_structs))))
    # Use a literal when there is only one key: the optimizer drops it from the grouping, keeping rows narrow.
    key_index_col = col("key") if len(keys) > 1 else lit(0).alias("key")
    counts = (
        union_all(scans)
        .groupBy(
            key_index_col,
            *(f"value_{position}" for position in range(len(keys[0].columns))),
        )
        .agg(count_if("held").alias("held"), count_if("used").alias("used"))
    )
    key_count = col("held")
    reference_count = col("used")
    report_rows = []
    for key_index, key in enumerate(keys):
        is_current_key = col("key") == key_index
        if key.is_primary:
            report_rows.append(
                _report_row(
                    key.holder,
                    "primary_key",
                    key.columns,
                    F.sum(when(is_current_key & (key_count > 1), key_count)),
                )
            )
        if key.referrer:
            is_orphan = is_current_key & (key_count == 0) & isnotnull("value_0")
            report_rows.append(
                _report_row(
                    key.referrer,
                    "foreign_key",
                    key.columns,
                    F.sum(when(is_orphan, reference_count)),
                )
            )
    return _aggregate_report_rows(counts, report_rows)


def _check_not_null_constraints(table: Table) -> DataFrame:
    spec = table.spec
    report_rows = [
        _report_row(spec.name, "not_null", [name], count_if(isnull(name)))
        for name in spec.required
    ]
    return _aggregate_report_rows(table.read().filter(~spec.is_complete()), report_rows)


def _report_row(
    table_name: str, constraint: str, columns: Sequence[str], violating_rows: Column
) -> Column:
    return struct(
        lit(table_name).alias("table_name"),
        lit(constraint).alias("constraint"),
        lit(",".join(columns)).alias("column_names"),
        zeroifnull(violating_rows).alias("violating_rows"),
    )


def _aggregate_report_rows(df: DataFrame, report_rows: Sequence[Column]) -> DataFrame:
    return df.agg(array(*report_rows).alias("lines")).select(inline("lines"))
