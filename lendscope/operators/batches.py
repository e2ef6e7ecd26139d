"""Matrix aggregations that run NumPy on Arrow batches in each task and tree-reduce the results."""

import math
import pickle
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Approximate limit on the number of partial results that one task or the driver receives.
FAN_IN = 64


def serialize_batches(df: DataFrame) -> DataFrame:
    """Serialize ``df`` to compressed Arrow batches, one per output row.

    Converting rows to Arrow costs far more than the computation on them, so cache this format when
    ``reduce_batches`` will read a table repeatedly.
    """
    dtypes = dict(df.dtypes)
    # Arrow conversion has a per-column overhead, so transfer the columns of each numeric type as one array.
    numeric_cols_by_type = {
        dtype: [name for name in dtypes if dtypes[name] == dtype]
        for dtype in ("int", "double")
    }
    arrays = (
        F.array(*names).alias(f"_{dtype}")
        for dtype, names in numeric_cols_by_type.items()
        if names
    )
    narrow_df = df.select(
        *arrays,
        *(name for name, dtype in dtypes.items() if dtype not in numeric_cols_by_type),
    )

    def extract_column(batch: pa.RecordBatch, name: str, dtype: str) -> pa.Array:
        if names := numeric_cols_by_type.get(dtype):
            values = batch.column(f"_{dtype}").flatten()
            return values.take(np.arange(names.index(name), len(values), len(names)))
        return (
            batch.column(name).dictionary_encode()
            if dtype == "string"
            else batch.column(name)
        )

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
        for batch in batches:
            encoded_batch = pa.record_batch(
                {
                    name: extract_column(batch, name, dtype)
                    for name, dtype in dtypes.items()
                }
            )
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                sink, encoded_batch.schema, options=options
            ) as writer:
                writer.write_batch(encoded_batch)
            yield pa.record_batch({"batch": [sink.getvalue().to_pybytes()]})

    return narrow_df.mapInArrow(serialize_partition, "batch BINARY")


def deserialize_batches(serialized: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield the Arrow batches stored by ``serialize_batches``. String columns are dictionary-encoded."""
    for payload in serialized.column("batch"):
        yield from pa.ipc.open_stream(payload.as_buffer())


def _reduce_partitions[T](
    df: DataFrame, summarize: Callable[[pa.RecordBatch], T], merge: Callable[[T, T], T]
) -> DataFrame:
    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = (summarize(batch) for batch in batches if batch.num_rows)
        first = next(summaries, None)
        if first is not None:
            yield pa.record_batch(
                {"summary": [pickle.dumps(reduce(merge, summaries, first))]}
            )

    return df.mapInArrow(reduce_partition, "summary BINARY")


def reduce_batches[T](
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], T],
    merge: Callable[[T, T], T],
    fan_in: int = FAN_IN,
) -> T | None:
    """Summarize each batch of ``df`` and tree-reduce the summaries; return None if ``df`` is empty.

    A summary must consist of plain containers and arrays whose size doesn't depend on the row count.
    """

    def merge_summaries(batch: pa.RecordBatch) -> T:
        return reduce(merge, map(pickle.loads, batch.column("summary").to_pylist()))

    summaries_df = _reduce_partitions(df, summarize, merge)
    n_partitions = summaries_df.rdd.getNumPartitions()
    while n_partitions > fan_in:
        n_partitions = math.ceil(n_partitions / fan_in)
        summaries_df = _reduce_partitions(
            summaries_df.repartition(n_partitions), merge_summaries, merge
        )
    collected = [pickle.loads(row.summary) for row in summaries_df.collect()]
    return reduce(merge, collected) if collected else None
