"""Helpers for running vectorised Python UDFs over a text column with bounded memory per task."""

import pickle
from collections.abc import Callable, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Intermediate arrays use tens of bytes per byte of text. This slice size keeps them roughly within the CPU caches.
SLICE_BYTES = 1 << 19

# The JVM and Python hold several copies of each batch, so Spark's default of 64 MB uses too much memory.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def make_text_udf(
    schema: str, func: Callable[..., Mapping], slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that takes a text column plus any extra columns and returns a struct matching `schema`.

    `func` receives Arrow arrays holding about `slice_bytes` of complete texts, and returns values keyed by field name.
    Only the argument columns are sent to Python; all other columns stay in the JVM. If the session has no explicit
    Arrow batch size limit, this sets it to `BATCH_BYTES`.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def process_slice(*columns):
        result = func(*columns)
        return pa.StructArray.from_arrays(
            [pa.array(result[field.name], field.type) for field in fields],
            fields=fields,
        )

    def process_batch(*columns: pa.Array) -> pa.Array:
        slice_ids = (
            np.cumsum(pc.binary_length(columns[0]).fill_null(0).to_numpy())
            // slice_bytes
        )
        offsets = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(slice_ids)]
        return pa.concat_arrays(
            [
                process_slice(*(column[a:b] for column in columns))
                for a, b in pairwise(offsets)
            ]
        )

    # The UDF is deterministic. The flag only stops Spark from re-evaluating it for each filter that references it.
    return F.arrow_udf(process_batch, result_type).asNondeterministic()


def list_column(
    values: np.ndarray | pa.Array | Mapping[str, np.ndarray], offsets: np.ndarray
) -> pa.Array:
    """Build a list array whose row i is `values[offsets[i]:offsets[i + 1]]`. A mapping of arrays becomes structs."""
    if isinstance(values, Mapping):
        values = pa.StructArray.from_arrays(list(values.values()), names=list(values))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model together with its code, so executors don't need the package installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, model: object):
        self.model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.model),)
