"""Count the hashes exclusive to each owner, optimised for inputs where nearly all hashes are distinct.

At this cardinality a row-wise aggregation gains nothing from map-side combining, and every hash costs a lookup, a spill
and a shuffled row. Instead, each batch is deduplicated by sorting and shuffled as one pair of arrays per hash bucket.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsrisk.llm.tasks import list_column

HASHES_PER_BUCKET = 1 << 19
# Buckets are hash-partitioned across tasks, so several per task are needed to balance the load.
BUCKETS_PER_TASK = 4
# Sentinel owner for a hash that belongs to multiple owners.
SHARED_OWNER = 0


def count_exclusive_hashes(
    df: DataFrame, n_hashes: float, bucket_size: int = HASHES_PER_BUCKET
) -> DataFrame:
    """Given (`owner`, `hashes`) rows, return each `owner` that has exclusive hashes, with their count as `n_own`.

    `n_hashes` is the estimated total length of all arrays; it only sizes the buckets and never affects the result.
    Duplicate hashes for an owner count once, within or across rows. Null and empty arrays are ignored. A hash listed
    under `SHARED_OWNER` or a null owner is not exclusive to any owner.

    Each batch emits a hash only once regardless of its frequency, and buckets are deduplicated incrementally as they
    are read. A task therefore holds at most about twice `bucket_size` hashes in memory.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(math.ceil(n_hashes / bucket_size), BUCKETS_PER_TASK * n_partitions)

    def bucket_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_partition_by_bucket(batch, n_buckets) for batch in batches)

    def count_exclusive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _count_bucket(batches, bucket_size)

    buckets = df.select("owner", "hashes").mapInArrow(
        bucket_rows, "bucket long, hashes array<long>, owners array<long>"
    )
    counts = buckets.groupBy("bucket").applyInArrow(
        count_exclusive, "owner long, n_own long"
    )
    return counts.groupBy("owner").agg(F.sum("n_own").alias("n_own"))


def _partition_by_bucket(batch: pa.RecordBatch, n_buckets: int) -> pa.RecordBatch:
    lengths = batch["hashes"].value_lengths().fill_null(0).to_numpy()
    owners = np.repeat(batch["owner"].fill_null(SHARED_OWNER).to_numpy(), lengths)
    hashes, owners = _deduplicate_hashes(
        [batch["hashes"].flatten().to_numpy()], [owners]
    )
    buckets = (hashes % n_buckets).astype(np.min_scalar_type(n_buckets))
    # A stable sort keeps each owner's hashes contiguous, so the owners array compresses well in the shuffle.
    order = np.argsort(buckets, kind="stable")
    bucket_ids, bucket_starts = np.unique(buckets[order], return_index=True)
    offsets = np.append(bucket_starts, len(order))
    arrays = (
        bucket_ids.astype(np.int64),
        list_column(hashes[order], offsets),
        list_column(owners[order], offsets),
    )
    return pa.record_batch(list(arrays), names=["bucket", "hashes", "owners"])


def _count_bucket(
    batches: Iterator[pa.RecordBatch], bucket_size: int
) -> pa.RecordBatch:
    hashes, owners, n_buffered = [], [], 0
    for batch in batches:
        if n_buffered >= bucket_size:
            hashes, owners = (
                [deduplicated] for deduplicated in _deduplicate_hashes(hashes, owners)
            )
            n_buffered = 0
        hashes.append(batch["hashes"].flatten().to_numpy())
        owners.append(batch["owners"].flatten().to_numpy())
        n_buffered += len(hashes[-1])
    _, owner_ids = _deduplicate_hashes(hashes, owners)
    return pa.record_batch(
        list(np.unique(owner_ids[owner_ids != SHARED_OWNER], return_counts=True)),
        names=["owner", "n_own"],
    )


def _deduplicate_hashes(
    hash_chunks: list[np.ndarray], owner_chunks: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Keep one occurrence of each hash, paired with its owner, or with `SHARED_OWNER` if it has several."""
    hashes = np.concatenate(hash_chunks)
    owners = np.concatenate(owner_chunks)
    order = np.argsort(hashes)
    is_first = np.ones(len(order), bool)
    is_first[1:] = np.diff(hashes[order]) != 0
    unique_idx = order[is_first]
    duplicate_idx = order[~is_first]
    canonical_idx = unique_idx[np.cumsum(is_first)[~is_first] - 1]
    owners[canonical_idx[owners[canonical_idx] != owners[duplicate_idx]]] = SHARED_OWNER
    return np.delete(hashes, duplicate_idx), np.delete(owners, duplicate_idx)
