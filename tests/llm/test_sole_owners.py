import random
from collections import Counter, defaultdict

import pytest

from tests.helpers import collect_sorted_tuples
from tsrisk.llm.sole_owners import SHARED_OWNER, count_exclusive_hashes
from tsrisk.sources.tables import create_local_table

OWNER_HASHES_SCHEMA = "owner long, hashes array<long>"


def brute_force_exclusive_counts(rows):
    owners_by_hash = defaultdict(set)
    for owner, hashes in rows:
        for hash_value in hashes or ():
            owners_by_hash[hash_value].add(owner)
    exclusive_owners = [
        owner
        for owners in owners_by_hash.values()
        if len(owners) == 1
        for owner in owners - {SHARED_OWNER, None}
    ]
    return sorted(Counter(exclusive_owners).items())


@pytest.mark.parametrize(
    ("batch_rows", "n_hashes", "bucket_hashes"),
    [(10_000, 0, 1 << 19), (3, 0, 5), (7, 3000, 5)],
)
def test_matches_brute_force_across_batch_and_bucket_sizes(
    spark, configure, batch_rows, n_hashes, bucket_hashes
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rng = random.Random(3)
    hash_pool = [rng.randrange(-(2**63), 2**63) for _ in range(2000)]
    rows = [
        (
            rng.randint(-40, 40),
            [hash_pool[0], *rng.choices(hash_pool, k=rng.randrange(30))],
        )
        for _ in range(150)
    ]
    rows += [
        *rows[:40],
        (50, None),
        (51, []),
        (52, [-(2**63), 2**63 - 1, 0, 0]),
        (None, hash_pool[:50]),
        (SHARED_OWNER, [1]),
    ]
    owner_hashes_df = create_local_table(spark, rows, OWNER_HASHES_SCHEMA).repartition(
        3
    )
    assert collect_sorted_tuples(
        count_exclusive_hashes(owner_hashes_df, n_hashes, bucket_hashes)
    ) == brute_force_exclusive_counts(rows)


@pytest.mark.parametrize("rows", [[], [(1, []), (2, None)], [(1, [7]), (2, [7])]])
def test_returns_no_rows_without_exclusive_hashes(spark, rows):
    assert (
        count_exclusive_hashes(
            create_local_table(spark, rows, OWNER_HASHES_SCHEMA), 2
        ).collect()
        == []
    )
