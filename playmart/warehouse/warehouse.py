"""A collection of tables stored under one root location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.folder import Folder
from playmart.scratch import scratch_path
from playmart.warehouse.commits import Commits
from playmart.warehouse.spec import TableSpec
from playmart.warehouse.table import Audit, Table


class Warehouse:
    """The tables under one location, each in a folder named after it. `warehouse[spec]` opens a table.

    `audit` is an optional pre-commit hook that receives the table name and the staged rows of every write.
    It can abort the write by raising an exception.
    """

    def __init__(self, spark: SparkSession, location: str, audit: Audit | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self._audit = audit
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch folder."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def __getitem__(self, spec: TableSpec) -> Table:
        if spec.name not in self._tables:
            self._tables[spec.name] = Table(
                self.spark, f"{self.location}/{spec.name}", spec, self._audit
            )
        return self._tables[spec.name]

    def publish(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and return the stored rows."""
        self[spec].current().replace(df)
        return self[spec].read()

    def tables(self) -> dict[str, Table]:
        """Return the existing tables keyed by name, using the specs stored in their latest commits."""
        root = Folder(self.spark, self.location)
        latest_commits = (
            Commits(Folder(self.spark, root.path(name))).latest()
            for name in root.children()
        )
        specs = [
            TableSpec.from_dict(commit.definition)
            for commit in latest_commits
            if commit.operation != "drop"
        ]
        return {spec.name: self[spec] for spec in specs}

    def purge(self) -> list[str]:
        """Run `Table.purge` on every table, including dropped ones, and return the remaining unreferenced folders."""
        root = Folder(self.spark, self.location)
        discovered_tables = {
            name: Table(self.spark, root.path(name), TableSpec(name, {}))
            for name in root.children()
        }
        tables = [
            table
            for table in (discovered_tables | self._tables).values()
            if table.commits.latest().version
        ]
        return [path for table in tables for path in table.purge()]

    def register_views(self) -> None:
        """Register every table as a temp view of the same name in this session.

        The views reflect later commits from any session of this Spark application and remain valid after a reset.
        """
        for name, table in self.tables().items():
            self.spark.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS SELECT * FROM {table.shared_view()}"
            )

    def sql(self, statement: str) -> DataFrame:
        """Run a query against the latest table versions, including those written by other applications."""
        self.register_views()
        return self.spark.sql(statement)
