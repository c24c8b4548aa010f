"""Erase the data of users who closed their account."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnotnull, lit, zeroifnull

from playmart.operators.frames import literal_rows
from playmart.operators.joins import JoinType, lookup_join
from playmart.schema import LOAD_ERRORS, REJECTED_ROWS, STAGING_EVENTS
from playmart.session import side_by_side
from playmart.star.events import on_page
from playmart.warehouse import Table, TableSpec, Warehouse

CLOSED_ACCOUNTS = TableSpec(
    "closed_accounts",
    {"user_id": "bigint"},
    required=("user_id",),
    primary_key=("user_id",),
)

# SQL expressions that extract the user ID from each quarantine table. Malformed JSON may still contain one.
_QUARANTINE_USER_ID_EXPRS = {
    REJECTED_ROWS.name: "get_json_object(row_json, '$.user_id')",
    LOAD_ERRORS.name: r"""regexp_extract(body, r'"userId"\s*:\s*"?\s*(-?[0-9]+)')""",
}


class ErasureResult(NamedTuple):
    """A report with one row per table, plus retired folders from earlier runs that may still contain erased rows."""

    report: DataFrame
    retired_folders: list[str]

    def require_complete(self) -> DataFrame:
        """Return the report as proof of erasure, or raise `IncompleteErasureError` if retired folders remain."""
        if self.retired_folders:
            folders = "\n".join(self.retired_folders)
            raise IncompleteErasureError(
                f"the erasure is complete only once these retired folders are removed:\n{folders}"
            )
        return self.report


class IncompleteErasureError(RuntimeError):
    """Erased rows are gone from the tables but may remain in files from earlier runs, which no job deletes."""


def erase_closed_accounts(warehouse: Warehouse) -> ErasureResult:
    """Delete the rows of closed accounts from both quarantine tables and every table with a `user_id` column.

    The account closure events are themselves deleted from the staged log, so the user IDs are first
    saved to `closed_accounts`. This lets a restarted run erase the same users.
    """
    accounts_table = warehouse[CLOSED_ACCOUNTS]
    closure_events = (
        warehouse[STAGING_EVENTS]
        .read()
        .filter(on_page("CloseAccount") & isnotnull("user_id"))
    )
    accounts_table.append(
        closure_events.select("user_id")
        .distinct()
        .join(accounts_table.read(), "user_id", "anti")
    )
    closed_accounts = accounts_table.read()

    all_tables = warehouse.tables().items()
    tables = [
        table
        for name, table in all_tables
        if "user_id" in table.spec.columns or name in _QUARANTINE_USER_ID_EXPRS
    ]
    tables.remove(accounts_table)
    with side_by_side(
        warehouse.spark,
        lambda table: _erase_closed_accounts(table, closed_accounts),
        tables,
    ) as report_rows:
        ddl = "table_name string, rows_before bigint, rows_after bigint, users_erased bigint"
        report = literal_rows(warehouse.spark, report_rows, ddl)
    return ErasureResult(report, warehouse.purge())


def _erase_closed_accounts(
    table: Table, closed_accounts: DataFrame
) -> tuple[str, int, int, int]:
    """Rewrite the affected partitions without the closed accounts' rows, and return the table's report row."""
    snapshot = table.current()
    user_id = expr(_QUARANTINE_USER_ID_EXPRS.get(table.spec.name, "user_id")).try_cast(
        "bigint"
    )

    def join_closed_accounts(df: DataFrame, how: JoinType = "semi") -> DataFrame:
        return lookup_join(
            df.withColumn("user_id", user_id), closed_accounts, ["user_id"], how
        )

    rows_before, users_erased = (
        snapshot.read()
        .groupBy(user_id.alias("user_id"))
        .count()
        .join(closed_accounts.withColumn("is_closed", lit(True)), "user_id", "left")
        .agg(zeroifnull(F.sum("count")), count("is_closed"))
        .first()
    )
    if not users_erased:
        return table.spec.name, rows_before, rows_before, 0
    partitions = snapshot.partitions_holding(join_closed_accounts)
    snapshot.replace(
        join_closed_accounts(snapshot.read(partitions), "anti"), partitions=partitions
    )
    return table.spec.name, rows_before, table.read().count(), users_erased
