"""Adding up arrays that every task has filled, without gathering them all."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_SCHEMA = "part int, numbers binary"


def array_sum(rows: DataFrame, fill: Callable[[Iterator[pa.RecordBatch]], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The sum over all tasks of the array of floats that ``fill`` makes of a task's
    rows.  Its first axis is added up in parallel; only the sum, whose size is
    fixed by ``shape``, comes to the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [part.astype(np.float64).tobytes() for part in fill(batches)]
        yield pa.record_batch([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], ["part", "numbers"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, numbers in zip(batch["part"].to_pylist(), batch["numbers"].to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(numbers)
        yield pa.record_batch([pa.array(sums, pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["part", "numbers"])

    total = np.zeros(shape)
    for row in rows.mapInArrow(count, _SCHEMA).repartition(shape[0], "part").mapInArrow(add, _SCHEMA).toLocalIterator():
        total[row.part] += np.frombuffer(row.numbers)
    return total
