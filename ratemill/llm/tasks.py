"""Helpers for running numpy code on bounded-size chunks inside Spark tasks."""

import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratemill.llm.arrays import Ragged, run_start_mask, chunk_slices, run_offsets

Columns = Sequence[np.ndarray | pa.Array]


def map_column(
    df: DataFrame,
    column: str,
    func: Callable[[Ragged], Columns],
    result_ddl: str,
    portion: int = 1 << 20,
) -> DataFrame:
    """Replace a text or array `column` with the columns that `func` returns, whose schema is given by `result_ddl`.

    `func` receives whole rows in chunks of about `portion` bytes or elements. Nulls are passed as empty rows.
    """
    passthrough_schema = df.drop(column).schema
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_cols = passthrough_schema.names
    arrow_schema = to_arrow_schema(result_schema)

    def map_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = Ragged.from_arrow(batch[column])
            for chunk in chunk_slices(inputs.offsets, portion):
                result = pa.record_batch(
                    list(func(inputs[chunk])), names=arrow_schema.names
                ).cast(arrow_schema)
                yield pa.record_batch(
                    batch[chunk].select(passthrough_cols).columns + result.columns,
                    passthrough_cols + arrow_schema.names,
                )

    return df.mapInArrow(
        map_chunks, StructType(passthrough_schema.fields + result_schema.fields)
    )


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key_col: str, payload_col: str, portion: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key_col` to about `portion` bytes of `payload_col` per batch, without splitting groups.

    The caller is responsible for limiting group size.
    """
    pending_group = None
    for batch in batches:
        if pending_group is not None:
            batch = pa.concat_batches([pending_group, batch])
        group_starts = run_offsets(run_start_mask(batch[key_col].to_numpy()))[:-1]
        for group_slice in chunk_slices(
            Ragged.from_arrow(batch[payload_col]).offsets[group_starts], portion
        ):
            yield batch[
                group_starts[group_slice.start] : group_starts[group_slice.stop]
            ]
        pending_group = batch[group_starts[-1] :] if len(group_starts) else None
    if pending_group is not None:
        yield pending_group


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model with its code. Each Python worker loads it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object. A plain broadcast would require this package on the executors."""

    def __init__(self, model: object) -> None:
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
