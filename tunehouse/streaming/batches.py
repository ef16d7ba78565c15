"""Exactly-once micro-batch writes to warehouse tables."""

import math
import uuid
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set
from pyspark.sql.streaming import DataStreamWriter

from tunehouse.storage import Table, TableSpec, Warehouse

WRITES_PER_COMPACTION = 8


@dataclass(frozen=True)
class Batch:
    """A micro-batch. After a restart, Spark may replay the last one with the same batch ID (``number``).

    Jobs commit its ``mark`` with their rows, so each table tracks the progress of the streams that write to it.
    """

    rows: DataFrame
    stream: str
    number: int

    @property
    def mark(self) -> dict[str, int]:
        """The commit metadata that marks this batch as applied to a table."""
        return {f"batch_of_{self.stream}": self.number}

    def is_in(self, table: Table) -> bool:
        """Return whether this batch has already been committed to the table."""
        return self.mark.items() <= table.notes.items()

    def distinct_values(self, expr: Column) -> list:
        """Collect an expression's distinct values in the batch. Intended for low-cardinality partition values."""
        return (
            self.rows.select(expr.alias("value")).agg(collect_set("value")).first()[0]
        )


def build_foreach_batch_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    target: TableSpec,
    process_batch: Callable[[Batch], None],
    name: str = "main",
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` on every micro-batch and checkpoints inside the warehouse.

    The checkpoint is tied to the ``target`` table, which is created if necessary. Dropping that table makes
    the stream start from the beginning. Streams that write to the same table need different names.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(
            Batch(
                batch_df,
                batch_df.sparkSession.sparkContext.getLocalProperty(
                    "sql.streaming.queryId"
                ),
                batch_id,
            )
        )

    table = warehouse.ensure(target)
    checkpoint_key = f"checkpoint_of_{name}"
    if checkpoint_key not in table.notes:
        table.note(**{checkpoint_key: f"_streams/{target.name}-{uuid.uuid4().hex}"})
    return stream_df.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", f"{warehouse.location}/{table.notes[checkpoint_key]}"
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def upsert_batch(
    table: Table, batch: Batch, combine: Callable[[DataFrame], DataFrame]
) -> None:
    """Upsert a batch into a merge-on-read table whose rows are merged by an associative, commutative ``combine``.

    The batch is pre-aggregated and appended, so the cost depends on batch size, not table size. Whenever
    eight writes cover a similar number of batches, they are compacted into one. A row is thus rewritten
    only a logarithmic number of times, and readers have few rows per key left to merge.
    """
    if not batch.is_in(table):
        table.append(combine(batch.rows), **batch.mark)
    while len(tier_paths := _select_compaction_tier(table)) >= WRITES_PER_COMPACTION:
        table.swap(
            tier_paths,
            table.write(
                combine(table.read_placed(tier_paths).select(*table.spec.columns))
            ),
        )


def _select_compaction_tier(table: Table) -> list[str]:
    tiers = defaultdict(list)
    for path, (first_version, last_version) in table.paths.items():
        tiers[
            int(math.log(last_version - first_version + 1, WRITES_PER_COMPACTION))
        ].append(path)
    return max(tiers.values(), key=len, default=[])
