"""Warehouse tables stored as plain Parquet or ORC, read and written by Spark with atomic commits.

Spark's built-in overwrite deletes data before writing, and a retried append duplicates rows. Tables therefore
follow the write-audit-publish pattern. Spark writes new rows to a separate directory that is not yet visible
to readers. If they pass the audit, a small commit file lists the directories that now make up the table::

    <table>/data/<write>/[part=<value>/]*.parquet or *.orc
    <table>/commits/<version>.json

Data files are immutable, so a DataFrame always reflects the version it was read from. Each table supports one
writer at a time.
"""

from playmart.warehouse.spec import TableSpec
from playmart.warehouse.table import (
    Audit,
    ConcurrentChange,
    MissingRequiredValue,
    Snapshot,
    Table,
    Write,
    commit_in_order,
)
from playmart.warehouse.warehouse import Warehouse

__all__ = [
    "Audit",
    "ConcurrentChange",
    "MissingRequiredValue",
    "Snapshot",
    "Table",
    "TableSpec",
    "Warehouse",
    "Write",
    "commit_in_order",
]
