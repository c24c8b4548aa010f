"""Streaming job definition and execution."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playmart.scratch import scratch_scope
from playmart.warehouse import Batch, TableSpec, Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that incrementally updates a table.

    Attributes:
        apply: Writes one micro-batch to the warehouse. Every write must use the supplied `Batch`.
        columns: Columns to select from the input stream.
        keep: Optional row filter for the input stream. Both the filter and the projection are pushed down to the scan.
    """

    name: str
    table: TableSpec
    apply: Callable[[Warehouse, DataFrame, Batch], None]
    columns: Sequence[str] = ("*",)
    keep: Callable[[DataFrame], DataFrame] | None = None

    def start(
        self,
        stream: DataFrame,
        warehouse: Warehouse,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Resume from the job's checkpoint in this warehouse, or start over if its table has since been dropped.

        With a `trigger_interval` such as '5 minutes', the query keeps running; otherwise it stops after the available input.
        Scratch tables are removed after each micro-batch so that the shared scratch directory does not grow over time.
        """
        writer_id = f"stream/{self.name}"
        dropped_at = warehouse[self.table].commits.latest().dropped_at

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(warehouse.spark):
                self.apply(warehouse, batch_df, Batch(writer_id, batch_id))

        filtered_stream = (self.keep(stream) if self.keep else stream).select(
            *self.columns
        )
        return (
            filtered_stream.writeStream.foreachBatch(process_batch)
            .option(
                "checkpointLocation",
                f"{warehouse.location}/_streams/{self.name}/{dropped_at}",
            )
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .start()
        )

    def catch_up(self, stream: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Process all available input and return the target table."""
        self.start(stream, warehouse).awaitTermination()
        return warehouse[self.table].read()
