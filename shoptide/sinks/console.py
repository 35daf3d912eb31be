"""Console sink that prints a labeled preview of each output for monitoring a job."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from shoptide.sinks.tables import LogTable, PartitionedTable
from shoptide.sinks.upsert import UpsertTable


def print_rows(label: str, df: DataFrame, limit: int) -> None:
    """Print up to `limit` rows under a `label`."""
    print(f"{label}:")
    df.show(limit, truncate=False)


def print_batch_updates(
    tables: Mapping[str, LogTable | PartitionedTable], batch_id: int, limit: int
) -> None:
    """Print the rows a micro-batch appended to each log table and the current rows of the rest.

    Upsert tables are shown with their latest windows first.
    """
    for name, table in tables.items():
        if isinstance(table, UpsertTable):
            sort_cols = [desc("window_end_ms"), *table.schema.names[1:2]]
            print_rows(name, table.read().orderBy(*sort_cols), limit)
        elif isinstance(table, PartitionedTable):
            print_rows(name, table.read(), limit)
        elif table.has_batch(batch_id):
            print_rows(name, table.read_batches([batch_id]), limit)
