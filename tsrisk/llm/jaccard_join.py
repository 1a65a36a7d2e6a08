"""Near-duplicate clustering using an exact Jaccard similarity self-join on word shingles.

1. Deduplicate documents with identical shingle sets.
2. Prune sets with too many exclusive shingles (found in no other set) to reach the similarity threshold.
3. Sort the shingles of the remaining sets by global frequency, rarest first. Merge sets that differ only in exclusive
   shingles, such as pages generated from one template, into a single node.
4. Apply prefix filtering: similar nodes must share a prefix shingle, so prefixes group them into candidate families.
   In a large family, nodes close to the core are guaranteed to match. They form a clique and skip pairwise comparison.
5. Partition cliques and families into blocks. A node probes only the blocks with which it shares a prefix shingle.
6. Join in tiles of bounded size by building a prefix tree for the block and probing it. Each tile emits link counts
   and a spanning forest instead of the matching pairs, and the forests are merged into connected components.

The only approximation is that shingles are compared by hashes of at least 57 bits.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsrisk.errors import InvalidSettingError
from tsrisk.functions.columns import unique_column_name
from tsrisk.llm.bloom import BloomFilter, bloom_left_join
from tsrisk.llm.cliques import find_cliques
from tsrisk.llm.columns import with_fields
from tsrisk.llm.components import connected_components
from tsrisk.llm.prefix_tree import build_tree, find_similar_sets
from tsrisk.llm.sole_owners import count_exclusive_hashes
from tsrisk.llm.tasks import list_column, make_text_udf
from tsrisk.llm.words import TokenizedTexts, counts_to_offsets, mix64
from tsrisk.operators.skew import join_lookup
from tsrisk.storage import Store, scratch_tables, materialise

# Approximate limits on the shingles and sets on each side of a tile; whichever is reached first applies.
MAX_TILE_SHINGLES = 1 << 19
MAX_TILE_SETS = 1024

_SET_KEY = ["size", "fingerprint"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length in words (`shingle_words`) and minimum Jaccard similarity (`percent`) for two texts to match."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise InvalidSettingError(
                "A shingle needs at least one word, and the similarity is 1 to 100 percent."
            )

    def least_overlap(self, size: str) -> Column:
        """Return the minimum number of shingles a set of this size must share with another to meet the threshold."""
        return F.expr(f"({self.percent} * {size} + 99) DIV 100")


def cluster_by_jaccard(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_sets: int = MAX_TILE_SETS,
    count_links: bool = True,
) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity.

    Returns one row per `doc_id` with `n_shingles`, `component_id` (the minimum id in its cluster) and `n_links`.

    The full `text` is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle length forms a
    single shingle. A null or blank text has no shingles and matches nothing. The threshold is inclusive. Rows with the
    same id count as one document, represented by the text with the most shingles. Rows with a null id are dropped.

    Near duplicates within half the maximum distance of their family's core take linear time. The rest are compared
    with the whole family, in tiles of `tile_sets` sets per side; the tile size does not affect the result. If
    `count_links` is False, `n_links` is omitted and the same clusters take linear time up to the full distance.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").where(
        "doc_id IS NOT NULL"
    )
    with scratch_tables(docs.sparkSession) as scratch:
        doc_sets, sets = _deduplicate_sets(texts, config, scratch)
        ranked_sets = scratch(
            _rank_shared_shingles(texts, sets.where("may_link"), config, scratch)
        )
        node_aggs = (
            F.min("set_id").alias("node"),
            F.sum("copies").alias("weight"),
            F.first("ranks").alias("ranks"),
        )
        nodes = scratch(
            ranked_sets.groupBy("size", "outline", "n_shared").agg(*node_aggs)
        )
        links = scratch(_find_links(nodes, config, tile_sets, count_links, scratch))
        set_clusters = scratch(
            _propagate_clusters_to_sets(
                sets, ranked_sets, nodes, links, config, scratch
            )
        )
        clusters = join_lookup(doc_sets, set_clusters, _SET_KEY, "left").selectExpr(
            "doc_id",
            "size AS n_shingles",
            "nvl(component_id, doc_id) AS component_id",
            "nvl(n_links, 0) AS n_links",
        )
        return materialise(clusters if count_links else clusters.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each `cluster_by_jaccard` cluster, preserving all columns.

    If several rows have that id, one with the longest text is kept. Rows with a null id or no words are all kept.
    """
    is_copy_col = unique_column_name(docs, "is_copy")
    clusters = cluster_by_jaccard(docs, config, count_links=False)
    near_duplicates = clusters.where("doc_id != component_id").select(
        "doc_id", F.lit(True)
    )
    duplicate_ids = (
        docs.groupBy("doc_id").count().where("count > 1").select("doc_id", F.lit(False))
    )
    typed_id = F.col("doc_id").cast(docs.select("doc_id").schema[0].dataType)
    flags = (
        near_duplicates.union(duplicate_ids)
        .toDF("doc_id", is_copy_col)
        .groupBy(typed_id)
        .agg(F.max(is_copy_col).alias(is_copy_col))
    )
    flags = materialise(flags)
    joined = bloom_left_join(docs, flags, "doc_id")
    unique_docs = joined.where(F.isnull(is_copy_col)).drop(is_copy_col)
    if flags.where(~F.col(is_copy_col)).isEmpty():
        return unique_docs
    duplicate_id_rows = (
        joined.where(~F.col(is_copy_col))
        .drop(is_copy_col)
        .select("doc_id", "text", F.struct("*").alias("row"))
    )
    longest_row = F.max_by("row", F.struct(F.length("text"), F.to_json("row"))).alias(
        "row"
    )
    return unique_docs.union(
        duplicate_id_rows.groupBy("doc_id").agg(longest_row).select("row.*")
    )


def _deduplicate_sets(
    texts: DataFrame, config: SimilarityConfig, scratch: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the document-to-set mapping and the distinct non-empty sets with `set_id`, `copies` and `may_link`.

    `set_id` is the set's minimum document id. Exclusive shingles lower a set's similarity to every other set. They are
    counted only in a fraction of the hash range equal to twice the maximum Jaccard distance. That count is a lower
    bound, so pruning on it is safe, and the remaining sets proceed to the join.
    """
    hash_fraction = min((100 - config.percent) / 50, 1.0)
    with scratch_tables(texts.sparkSession) as sketch_store:
        sketches = sketch_store(
            with_fields(texts, _shingle_set(config, hash_fraction)).drop("text")
        )
        largest_set = F.max(F.struct(*_SET_KEY)).alias("set")
        doc_sets = scratch(
            sketches.groupBy("doc_id").agg(largest_set).select("doc_id", "set.*")
        )
        (n_shingles,) = sketches.agg(F.sum("size")).first()
        set_hashes = sketches.selectExpr("fingerprint AS owner", "shingles AS hashes")
        exclusive_counts = count_exclusive_hashes(
            set_hashes, hash_fraction * (n_shingles or 0)
        ).withColumnRenamed("owner", "fingerprint")
        set_aggs = F.min("doc_id").alias("set_id"), F.count("*").alias("copies")
        sets = (
            doc_sets.where("size > 0")
            .groupBy(*_SET_KEY)
            .agg(*set_aggs)
            .join(exclusive_counts, "fingerprint", "left")
        )
        may_link = F.col("size") - F.coalesce(
            "n_own", F.lit(0)
        ) >= config.least_overlap("size")
        return doc_sets, scratch(sets.withColumn("may_link", may_link).drop("n_own"))


def _rank_shared_shingles(
    texts: DataFrame, sets: DataFrame, config: SimilarityConfig, scratch: Store
) -> DataFrame:
    """Return each set's shared shingles as ascending `ranks`, dropping sets below the minimum overlap.

    A rank is a shingle's hash prefixed with the floored log2 of its frequency among these sets.
    """
    candidates = sets.selectExpr("set_id AS doc_id", "fingerprint AS wanted", "copies")
    candidate_texts = (
        BloomFilter(candidates, "doc_id")
        .possible_hits(texts)
        .join(candidates, "doc_id")
    )
    full_sets = with_fields(candidate_texts, _shingle_set(config)).where(
        "fingerprint = wanted"
    )
    full_sets = scratch(
        full_sets.selectExpr("doc_id AS set_id", "size", "copies", "shingles")
    )
    postings = full_sets.withColumn("shingle", F.explode("shingles")).drop("shingles")
    frequencies = scratch(postings.groupBy("shingle").count().where("count > 1"))
    rank = F.shiftleft(F.floor(F.log2("count")), 57) + F.shiftrightunsigned(
        "shingle", 7
    )
    # Both sides are plain scans, so AQE can split the skewed partition of a very frequent shingle.
    shared = postings.join(frequencies.hint("merge"), "shingle")
    ranked_sets = shared.groupBy("set_id", "size", "copies").agg(
        F.sort_array(F.collect_set(rank)).alias("ranks")
    )
    keyed_sets = ranked_sets.withColumns(
        {"n_shared": F.size("ranks").cast("long"), "outline": F.xxhash64("ranks")}
    )
    return keyed_sets.where(F.col("n_shared") >= config.least_overlap("size"))


def _find_links(
    nodes: DataFrame,
    config: SimilarityConfig,
    tile_sets: int,
    count_links: bool,
    scratch: Store,
) -> DataFrame:
    """Return the linked nodes of each clique and tile, with a reachable node (`other`) and local count (`links`)."""
    families = scratch(_assign_families(nodes, config, scratch))
    family_sizes = families.groupBy("family").agg(
        F.count("*").alias("members"), _num_tile_slices(tile_sets)
    )
    large_families = scratch(family_sizes.where("parts > 1").drop("parts"))
    cliques = find_cliques(
        nodes, families, large_families, config.percent, count_links, scratch
    )
    assignments = families.join(cliques.select("node", "clique"), "node", "left")
    tiles = _assign_tiles(assignments, config, tile_sets, scratch).join(
        nodes.hint("merge"), "node"
    )
    tile_links = tiles.groupBy("block", "slice").applyInArrow(
        lambda tile: _join_tile(tile, config.percent),
        "node long, other long, links long",
    )
    return tile_links.unionByName(cliques.drop("clique"))


def _assign_families(
    nodes: DataFrame, config: SimilarityConfig, scratch: Store
) -> DataFrame:
    """Return each node's `prefix` shingles that also occur in another prefix; the most frequent is its `family`."""
    prefix = F.slice(
        "ranks", 1, (F.col("n_shared") - config.least_overlap("size") + 1).cast("int")
    )
    prefixes = nodes.select("node", "size", F.explode(prefix).alias("rank"))
    shared = join_lookup(
        prefixes, scratch(prefixes.groupBy("rank").count().where("count > 1")), ["rank"]
    )
    family = F.max(F.struct("count", "rank"))["rank"].alias("family")
    return shared.groupBy("node", "size").agg(
        family, F.collect_list("rank").alias("prefix")
    )


def _num_tile_slices(tile_sets: int) -> Column:
    """Return the number of slices a group of nodes needs to fit the tile size limits."""
    return F.ceil(
        F.sum(F.greatest("size", F.lit(MAX_TILE_SHINGLES // tile_sets)))
        / MAX_TILE_SHINGLES
    ).alias("parts")


def _assign_tiles(
    nodes: DataFrame, config: SimilarityConfig, tile_sets: int, scratch: Store
) -> DataFrame:
    """Assign each `node` to tiles (`block`, `slice`) on the build side (`resident`), the `probe` side, or both.

    A node's home block is derived from its clique, or its family if it has none. Each pair is compared only in the
    higher-numbered of its two blocks and in one slice, so each link is found once. Cliques get the highest block ids,
    so non-clique nodes are shuffled to a clique rather than the reverse. A clique's block is built only if probed.
    """

    def add_salt(df: DataFrame, group_col: str) -> DataFrame:
        """Add the number of partitions the group needs (`parts`) and each node's hash-based salt (`part`)."""
        large_groups = scratch(
            df.groupBy(group_col).agg(_num_tile_slices(tile_sets)).where("parts > 1")
        )
        with_parts = join_lookup(df, large_groups, [group_col], "left").fillna(
            {"parts": 1}
        )
        return with_parts.withColumn(
            "part", F.pmod(F.xxhash64(group_col, "node"), F.col("parts"))
        )

    # Ranks are non-negative, so the bitwise complement of a clique id cannot collide with a family id.
    blocked_nodes = add_salt(
        nodes.withColumn("family", F.expr("nvl(~clique, family)")), "family"
    )
    block_id = F.shiftrightunsigned(F.xxhash64("family", "part"), 1)
    blocked_nodes = blocked_nodes.withColumn(
        "home", F.when(F.isnull("clique"), F.bitwise_not(block_id)).otherwise(block_id)
    )
    probes = add_salt(
        scratch(_find_probe_blocks(blocked_nodes, config, scratch)), "block"
    )
    slices = F.when(
        F.col("resident"), F.sequence(F.lit(0), F.col("parts") - 1)
    ).otherwise(F.array("part"))
    tile_rows = probes.withColumn("slice", F.explode(slices)).selectExpr(
        "node", "block", "slice", "resident", "slice = part AS probe"
    )
    probed_tiles = probes.selectExpr("block", "part AS slice").distinct()
    clique_build_rows = blocked_nodes.where("clique IS NOT NULL").selectExpr(
        "node", "home AS block", "true AS resident", "false AS probe"
    )
    return tile_rows.unionByName(clique_build_rows.join(probed_tiles, "block"))


def _find_probe_blocks(
    nodes: DataFrame, config: SimilarityConfig, scratch: Store
) -> DataFrame:
    """Return the blocks each node must probe. Its own clique is filtered out before cliques are expanded to blocks."""
    postings = nodes.selectExpr(
        "node", "size", "clique", "home", "explode(prefix) AS rank"
    )
    size_bounds = F.min("size").alias("smallest"), F.max("size").alias("largest")
    blocks = postings.groupBy(
        "rank", F.col("clique").alias("host"), F.col("home").alias("block")
    )
    block_index = scratch(blocks.agg(*size_bounds))
    non_clique_probes = postings.where("clique IS NULL").join(block_index, "rank")
    clique_index = block_index.select("rank", "host").distinct()
    cross_clique_probes = (
        postings.join(clique_index, "rank")
        .where("clique != host")
        .join(block_index, ["rank", "host"])
    )
    size_filter = (F.col("largest") >= config.least_overlap("size")) & (
        F.col("size") >= config.least_overlap("smallest")
    )
    probes = non_clique_probes.unionByName(cross_clique_probes).where(
        (F.col("block") >= F.col("home")) & size_filter
    )
    return probes.selectExpr(
        "node", "size", "block", "block = home AS resident"
    ).distinct()


def _join_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Return each linked node's minimum reachable node and number of linked documents within the tile."""
    node, size, weight, is_build, is_probe = (
        tile[n].to_numpy() for n in ("node", "size", "weight", "resident", "probe")
    )
    ranks = tile["ranks"].to_numpy()
    build_rows = np.flatnonzero(is_build)
    probe_rows = np.flatnonzero(is_probe)
    roots = node.copy()
    link_counts = np.zeros(len(node), np.int64)
    if len(probe_rows) and len(node) > 1:
        tree = build_tree(ranks[build_rows], size[build_rows])
        for build_idx, probe_indices in find_similar_sets(
            tree, ranks[probe_rows], size[probe_rows], percent
        ):
            build_row = build_rows[build_idx]
            matched_rows = probe_rows[probe_indices]
            matched_rows = matched_rows[
                ~is_build[matched_rows] | (node[matched_rows] < node[build_row])
            ]
            link_counts[build_row] += weight[matched_rows].sum()
            link_counts[matched_rows] += weight[build_row]
            merged_roots = np.unique(np.append(roots[matched_rows], roots[build_row]))
            roots[np.isin(roots, merged_roots)] = merged_roots[0]
    return pa.table({"node": node, "other": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _propagate_clusters_to_sets(
    sets: DataFrame,
    ranked_sets: DataFrame,
    nodes: DataFrame,
    links: DataFrame,
    config: SimilarityConfig,
    scratch: Store,
) -> DataFrame:
    """Propagate component ids and link counts from nodes to their sets.

    Sets in the same node link to each other only if their shared shingles meet the similarity threshold.
    """
    node_clusters = (
        nodes.drop("ranks")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(connected_components(links, scratch), "node", "left")
        .withColumn(
            "cohesive",
            F.expr(f"100 * n_shared >= {config.percent} * (2 * size - n_shared)"),
        )
    )
    node_key = ["size", "outline", "n_shared"]
    linked_sets = join_lookup(
        ranked_sets.select("set_id", *node_key),
        scratch(node_clusters.where("cohesive OR links > 0")),
        node_key,
    )
    return (
        sets.join(linked_sets.drop(*node_key), "set_id", "left")
        .selectExpr(
            *_SET_KEY,
            "coalesce(root, node, set_id) AS component_id",
            "nvl(links, 0) + if(cohesive, weight, copies) - 1 AS n_links",
        )
        .where("n_links > 0")
    )


def _shingle_set(config: SimilarityConfig, hash_fraction: float = 1.0) -> Column:
    """Compute the set's `size` and `fingerprint`, and its `shingles` in the lowest `hash_fraction` of the hash range."""
    max_hash = np.uint64(min(int(hash_fraction * 2**64), 2**64 - 1))

    def shingle_batch(texts: pa.Array) -> dict:
        words = TokenizedTexts(texts)
        shingles = words.shingles(config.shingle_words)
        counts = np.maximum(words.counts - config.shingle_words + 1, words.counts > 0)
        sorted_hashes = np.concatenate(
            [
                np.sort(shingles[start : start + count])
                for start, count in zip(words.bounds, counts)
            ]
        )
        is_first = np.concatenate(
            [[True], sorted_hashes[1:] != sorted_hashes[:-1], [True]]
        )
        is_first[counts_to_offsets(counts)] = True
        first_indices = np.flatnonzero(is_first[: len(sorted_hashes)])
        distinct = sorted_hashes[first_indices]
        offsets = np.searchsorted(first_indices, counts_to_offsets(counts))
        sample_indices = np.flatnonzero(distinct <= max_hash)
        return {
            "size": np.diff(offsets),
            "fingerprint": np.diff(
                counts_to_offsets(mix64(distinct).view(np.int64))[offsets]
            ),
            "shingles": list_column(
                distinct[sample_indices].view(np.int64),
                np.searchsorted(sample_indices, offsets),
            ),
        }

    return make_text_udf(
        "size long, fingerprint long, shingles array<long>", shingle_batch
    )("text")
