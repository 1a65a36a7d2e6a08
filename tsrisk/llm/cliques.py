"""Find cliques in large families of near-duplicates without pairwise comparisons.

A family's core is the set C of shingles present in most of its members. Two sets containing a and b core shingles share
at least a + b - |C| shingles. Substituting this bound into the similarity test gives one term per set, its slack. Two
sets are guaranteed to match if their slacks sum to at least 0. All other pairs are left to the similarity join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsrisk.operators.skew import join_lookup
from tsrisk.sources.tables import create_empty_table
from tsrisk.storage import Store


def find_cliques(
    nodes_df: DataFrame,
    families_df: DataFrame,
    large_families_df: DataFrame,
    threshold_pct: int,
    count_links: bool,
    materialize: Store,
) -> DataFrame:
    """Return each `node` guaranteed to match its whole `clique`, with the minimum node as `other` and a `links` count.

    `nodes_df` holds each node's `size`, `weight` and `ranks`, and `families_df` its `family`, keyed by a shingle.
    `large_families_df` lists the families large enough to benefit, with their `members` count. If `count_links` is
    false, a node only has to match the most central node. This includes nodes twice as far from the core, and makes
    `links` an upper bound.
    """
    if large_families_df.isEmpty():
        return create_empty_table(
            nodes_df.sparkSession, "node long, clique long, other long, links long"
        )
    members_df = families_df.select("node", "family").join(
        nodes_df.hint("merge"), "node"
    )
    shingles_df = join_lookup(
        members_df, large_families_df, ["family"], sized_by=families_df
    ).withColumn("rank", F.explode("ranks"))
    core_shingles_df = materialize(
        shingles_df.groupBy("family", "members", "rank")
        .count()
        .where("2 * count > members")
        .drop("count")
    )
    slacks_df = materialize(
        _compute_slacks(
            members_df, families_df, core_shingles_df, threshold_pct, materialize
        )
    )

    margin = F.lit(0) if count_links else F.max("slack")
    margins_df = materialize(
        slacks_df.where("slack >= 0").groupBy("clique").agg(margin.alias("reach"))
    )
    eligible_df = join_lookup(slacks_df, margins_df, ["clique"]).where(
        "slack + reach >= 0"
    )
    largest_clique = F.max(F.struct("members", "clique"))["clique"].alias("clique")
    assignments_df = materialize(
        eligible_df.groupBy("node", "weight").agg(largest_clique)
    )
    totals_df = materialize(
        assignments_df.groupBy("clique").agg(
            F.min("node").alias("other"), F.sum("weight").alias("total")
        )
    )
    links_df = join_lookup(assignments_df, totals_df, ["clique"]).selectExpr(
        "node", "clique", "other", "total - weight AS links"
    )
    return materialize(links_df.where("links > 0"))


def _compute_slacks(
    nodes_df: DataFrame,
    families_df: DataFrame,
    core_shingles_df: DataFrame,
    threshold_pct: int,
    materialize: Store,
) -> DataFrame:
    """Compute each node's `slack` against at most two cores.

    The candidates are the node's own family and the largest family whose core contains the node's family key. The
    second recovers near-duplicates in which an edit removed the shingle that identifies their true family.
    """
    largest_family = F.max(F.struct("members", "family"))["family"]
    own_family = F.max(F.when(F.col("family") == F.col("rank"), F.col("family")))
    cliques_by_shingle_df = core_shingles_df.groupBy("rank").agg(
        F.array_distinct(
            F.array(largest_family, F.coalesce(own_family, largest_family))
        )
    )
    cores_df = core_shingles_df.groupBy("family", "members").agg(F.collect_list("rank"))
    candidates_df = join_lookup(
        nodes_df,
        materialize(cliques_by_shingle_df.toDF("family", "cliques")),
        ["family"],
        sized_by=families_df,
    )
    candidates_df = candidates_df.withColumn("clique", F.explode("cliques"))
    slack_expr = f"{100 + threshold_pct} * (2L * size(array_intersect(ranks, core)) - size(core)) - {2 * threshold_pct} * size AS slack"
    joined_df = join_lookup(
        candidates_df,
        materialize(cores_df.toDF("clique", "members", "core")),
        ["clique"],
    )
    return joined_df.selectExpr("node", "weight", "clique", "members", slack_expr)
