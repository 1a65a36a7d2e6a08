"""Helpers for processing grouped rows in the Arrow batches that Spark passes to a task."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_RESULTS_PER_BATCH = 256


def iter_consecutive_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[dict, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by key into (key values, batch slices) pairs, without buffering a whole group."""

    def iter_slices() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            key_changed = np.zeros(len(batch) - 1, dtype=bool)
            for key in keys:
                key_changed |= (
                    np.diff(batch[key].dictionary_encode("encode").indices.to_numpy())
                    != 0
                )
            for start, stop in pairwise(
                [0, *(np.flatnonzero(key_changed) + 1), len(batch)]
            ):
                yield batch[start:stop]

    return groupby(
        iter_slices(), key=lambda batch: {key: batch[key][0].as_py() for key in keys}
    )


def to_matrix(rows: pa.RecordBatch | pa.Table, columns: Sequence[str]) -> np.ndarray:
    return np.column_stack(
        [rows[name].to_numpy(zero_copy_only=False) for name in columns]
    ).astype(float)


def to_record_batches(
    results: Iterable[dict], schema: StructType
) -> Iterator[pa.RecordBatch]:
    arrow_schema = to_arrow_schema(schema)
    for records in batched(results, _RESULTS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(records, arrow_schema)
