"""Table-backed streaming state.

Some results depend on arbitrarily old input. Keeping it in Spark's state store would make the store as large as the
table itself. Date-partitioned Parquet is only read when a late row requires it, and a batch rewrites only the
partitions for its own dates, which also keeps them compacted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.frames import checkpoint_df
from ratemill.operators.versions import latest_version
from ratemill.sources.tables import TableLayout, Table
from ratemill.sources.warehouse import Warehouse


class Journal:
    """A log of all rows recorded by a stream, partitioned by the date column `dated_by`."""

    def __init__(
        self, warehouse: Warehouse, name: str, columns: str, dated_by: str
    ) -> None:
        layout = TableLayout(
            f"{columns}, batch_id bigint", ("source_id",), partition_by=dated_by
        )
        self._table = warehouse.open(Table, "ops", name, layout)
        self._dated_by = dated_by

    def record(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Store a batch's rows and return them. Idempotent: a replayed batch overwrites its earlier rows."""
        df = checkpoint_df(df.withColumn("batch_id", F.lit(batch_id)))
        self._table.replace(df.select(self._dated_by, "batch_id").distinct(), df)
        return df.drop("batch_id")

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows from all batches that match `keys_df` on its columns, which must include the date."""
        return self._table.matching(keys_df).drop("batch_id")


def merge_prices(price_table: Table, new_rates: DataFrame) -> DataFrame:
    """Return the affected partitions with `new_rates` merged in and flagged `is_new`.

    Rows are deduplicated by key: the latest `loaded_at` wins, and ties go to the incoming row.
    """
    existing = price_table.read_partitions(price_table.partitions_of(new_rates))
    combined = existing.withColumn("is_new", F.lit(False)).union(
        new_rates.select(*existing.columns, F.lit(True))
    )
    return latest_version(
        combined, price_table.layout.key, ["loaded_at", "is_new", "rate_per_unit"]
    )
