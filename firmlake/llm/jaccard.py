"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical shingle sets, so each is joined only once.
2. Prune sets that provably have too many unique shingles to match another. This removes most sets.
3. Sort the remaining shingles in one global order, rarest first, for prefix filtering: two similar
   sets must share a shingle in their prefixes. Sets that differ only in their unique shingles, such
   as one page with different timestamps, are equivalent and are joined through one representative.
4. Partition the sets into trees of bounded size, co-locating similar sets. Each set probes only the
   trees that contain a shingle of its prefix, where `PrefixTree` finds its matches.
5. Emit link counts and a spanning forest from each tree instead of all pairs, and merge the forests.

Counting links requires comparing all near-duplicates of a text pairwise. When only clusters are
needed, a linear pass before step 4 finds the large ones, and their members are not compared again.

Shingles are compared by hash; nothing else is approximate.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.graph.components import label_connected_components
from firmlake.llm.arrays import (
    extend_hashes,
    to_list_column,
    mark_run_starts,
    split_batches,
    hash_words,
)
from firmlake.llm.columns import document_id, text_bytes
from firmlake.llm.frames import Workspace
from firmlake.llm.prefix_tree import PrefixTree
from firmlake.operators.dedup import get_first_per_key
from firmlake.operators.joins import lookup_join, shuffled_lookup_join, semi_join

MAX_SETS_PER_TREE = 1024
_MAX_SHINGLES_PER_TREE = 500_000
_BATCH_BYTES = 2 << 20
_HAS_CANDIDATES = "tree != other OR count > 1"


def cluster_near_duplicates(
    documents: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    sets_per_tree: int = MAX_SETS_PER_TREE,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Texts are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than `words` words
    is a single shingle. Null or blank texts have no shingles and never match. Every row is treated
    as a document, including duplicate rows and rows with a null id. Texts of any length are
    compared in full. Other columns are ignored, and empty input gives empty output.

    Args:
        documents: Must have `doc_id` and `text` columns.
        words: Number of words per shingle.
        threshold: Minimum similarity (inclusive) for linking a pair, in (0, 1].
        sets_per_tree: Approximate number of sets a task holds in one tree. Does not affect the
            result.
        count_links: Whether to return `n_links`. Disabling it gives the same clusters and makes the
            cost of a large group of near-duplicates linear rather than quadratic in its size.

    Returns:
        One row per input row, with `doc_id`, `n_shingles`, `component_id` (the smallest id in its
        connected component) and `n_links` (the number of other rows similar to it).
    """
    clusters = _cluster_documents(
        documents, words, threshold, sets_per_tree, count_links
    )
    return clusters.drop("text_key", "class_key")


def drop_near_duplicates(
    documents: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each cluster from `cluster_near_duplicates`.

    Exactly one row per cluster is kept: null ids sort last, and the text hash breaks ties. Null and
    blank texts belong to no cluster and are kept, but rows with the same id and text are still
    deduplicated. All columns are preserved.
    """
    key_cols = ["doc_id", "text_key"]
    clusters = _cluster_documents(
        documents, words, threshold, MAX_SETS_PER_TREE, count_links=False
    )
    order_by = ["doc_id NULLS LAST", "text_key"]
    representatives = get_first_per_key(
        clusters.filter("n_shingles > 0"), ["class_key"], order_by
    )
    retained_keys = representatives.unionByName(
        clusters.filter("n_shingles = 0")
    ).select(F.struct(*key_cols).alias("key"))
    join_key = F.struct(document_id(), F.xxhash64(text_bytes()).alias("text_key"))
    keyed_docs = documents.select(
        join_key.alias("key"), F.struct("*").alias("document")
    )
    tie_break = F.xxhash64(F.to_json(F.col("document").dropFields("text")))
    retained_docs = keyed_docs.join(retained_keys, "key", "left_semi").withColumn(
        "tie_break", tie_break
    )
    return get_first_per_key(retained_docs, ["key"], ["tie_break"]).select("document.*")


def _cluster_documents(
    documents: DataFrame,
    words: int,
    threshold: float,
    sets_per_tree: int,
    count_links: bool,
) -> DataFrame:
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError("words must be positive, and threshold above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    texts = documents.select(document_id(), text_bytes().alias("text"))
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    with Workspace(documents.sparkSession) as workspace:
        rows = workspace.store(_shingle_texts(texts, words, share=0).drop("shingles"))
        sets = workspace.store(
            rows.groupBy("set_key", "n_shingles").agg(
                F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
            )
        )
        candidates = workspace.store(
            _find_candidate_sets(sets, texts, words, min_similarity)
        )
        nodes = workspace.store(_with_shingles(candidates, texts, words))
        paths = workspace.store(_order_shingles_by_frequency(nodes, min_similarity))
        equivalent_sets = workspace.store(_group_equivalent_sets(paths, min_similarity))
        representatives = equivalent_sets.filter("node = leader").selectExpr(
            "node", "twin_copies AS copies"
        )
        distinct_paths = workspace.store(
            paths.drop("set_key", "doc_id", "copies").join(representatives, "node")
        )
        if count_links:
            components = _compute_link_counts(
                distinct_paths, min_similarity, sets_per_tree, workspace
            )
        else:
            components = _label_forests(
                _build_spanning_forests(
                    distinct_paths, min_similarity, sets_per_tree, workspace
                )
            )
            components = components.withColumn("links", F.lit(1))
        clusters = _assign_components_to_rows(
            rows, sets, _resolve_linked_sets(equivalent_sets, components)
        )
        return workspace.finish(clusters if count_links else clusters.drop("n_links"))


def hash_shingles(text: bytes, words: int) -> np.ndarray:
    """Return the distinct shingle hashes of a text in ascending order."""
    word_hashes = hash_words(text)
    width = min(words, len(word_hashes))
    shingles = word_hashes[: len(word_hashes) - width + 1]
    for offset in range(1, width):
        shingles = extend_hashes(shingles, word_hashes[offset : offset + len(shingles)])
    shingles = np.sort(shingles)
    return shingles[mark_run_starts(shingles)]


def _shingle_texts(texts: DataFrame, words: int, share: float) -> DataFrame:
    """Compute the digest and size of each text's shingle set.

    `shingles` contains only the hashes in the lowest `share` of the hash range.
    """
    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            sets = [hash_shingles(text, words) for text in batch["text"].to_pylist()]
            sampled = [
                hashes[: hashes.searchsorted(max_hash, "right")].view(np.int64)
                for hashes in sets
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_key": batch["text_key"],
                    "set_key": [xxhash.xxh3_128_digest(hashes) for hashes in sets],
                    "n_shingles": [len(hashes) for hashes in sets],
                    "shingles": to_list_column(sampled),
                }
            )

    return texts.mapInArrow(
        shingle_batches,
        "doc_id LONG, text_key LONG, set_key BINARY, n_shingles LONG, shingles ARRAY<LONG>",
    )


def _max_unmatched_shingles(threshold: Fraction) -> Column:
    """Return the maximum number of a set's shingles that can be missing from a similar set."""
    max_distance = 1 - threshold
    return F.expr(
        f"n_shingles * {max_distance.numerator} DIV {max_distance.denominator}"
    )


def _find_candidate_sets(
    sets: DataFrame, texts: DataFrame, words: int, threshold: Fraction
) -> DataFrame:
    """Return the sets that may be similar to another set.

    A set is pruned if more than `_max_unmatched_shingles` of its shingles occur in no other set.
    Counting them over part of the hash range gives a lower bound, which prunes most sets at a
    fraction of the shuffle cost.
    """
    sampled_shingles = _shingle_texts(texts, words, share=1.5 * (1 - threshold)).select(
        F.xxhash64("set_key").alias("owner"), F.explode("shingles").alias("shingle")
    )
    owners = sampled_shingles.groupBy("shingle").agg(
        F.min("owner").alias("owner"), F.max("owner").alias("last_owner")
    )
    unique_counts = (
        owners.filter("owner = last_owner")
        .groupBy("owner")
        .agg(F.count("*").alias("own"))
    )
    keyed_sets = sets.withColumn("owner", F.xxhash64("set_key"))
    sets_with_counts = keyed_sets.join(unique_counts.hint("merge"), "owner", "left")
    is_candidate = (F.col("n_shingles") > 0) & (
        F.coalesce("own", F.lit(0)) <= _max_unmatched_shingles(threshold)
    )
    return sets_with_counts.filter(is_candidate).select(*sets.columns)


def _with_shingles(sets: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """Add each set's full `shingles` and a `node` id, which is stable only once materialised."""
    shingled = _shingle_texts(semi_join(texts, sets, ["doc_id"]), words, share=1)
    distinct_sets = shingled.select("set_key", "shingles").dropDuplicates(["set_key"])
    return sets.join(distinct_sets, "set_key").withColumn(
        "node", F.monotonically_increasing_id()
    )


def _order_shingles_by_frequency(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Encode each set's shared shingles as ascending `tokens` and compute its `prefix` length.

    A token is a shingle hash with its log frequency in the high bits. Unique shingles would sort
    first; they never match, so they only shorten the prefix.
    """
    node_shingles = nodes.select("node", F.explode("shingles").alias("shingle"))
    shared_shingles = node_shingles.groupBy("shingle").count().filter("count > 1")
    token = F.expr("shiftleft(floor(log2(count)), 57) | shiftrightunsigned(shingle, 7)")
    paths = (
        shuffled_lookup_join(node_shingles, shared_shingles, ["shingle"])
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(token)).alias("tokens"))
        .join(nodes.drop("shingles"), "node")
    )
    n_unique = F.col("n_shingles") - F.size("tokens")
    prefix_length = (_max_unmatched_shingles(threshold) + 1 - n_unique).cast("int")
    return paths.withColumn("prefix", prefix_length).filter("prefix > 0")


def _group_equivalent_sets(paths: DataFrame, threshold: Fraction) -> DataFrame:
    """Group sets with the same size and tokens, and assign each group a representative (`leader`).

    `twin_copies` is the group's document count. `twin_links` counts the documents of the group's
    other sets that are similar to this set.
    """
    intersection_size = F.size("tokens").cast("long")
    union_size = 2 * F.col("n_shingles") - intersection_size
    signatures = paths.withColumns(
        {
            "shape": F.expr("struct(n_shingles, xxhash64(tokens), hash(tokens))"),
            "mutual": intersection_size * threshold.denominator
            >= union_size * threshold.numerator,
        }
    ).drop("tokens")
    groups = signatures.groupBy("shape").agg(
        F.min("node").alias("leader"), F.sum("copies").alias("twin_copies")
    )
    link_count = F.expr("IF(mutual, twin_copies - copies, 0) AS twin_links")
    equivalent_sets = shuffled_lookup_join(signatures, groups, ["shape"])
    return equivalent_sets.select(
        "node", "set_key", "doc_id", "leader", "twin_copies", link_count
    )


def _minhash_bucket(seed: int = 0) -> Column:
    """Return a bucket key shared by most near-duplicates of a text.

    Near-duplicates differ in their rarest tokens, so the key is a MinHash of the tokens that follow.
    """
    after_prefix = "slice(tokens, prefix, 1 + int(n_shingles / 4))"
    return F.expr(
        f"array_min(transform({after_prefix}, token -> xxhash64(token ^ {seed})))"
    )


def _explode_minhash_buckets(*seeds: int) -> Column:
    """Generate one row per seed, containing its `_minhash_bucket`."""
    return F.explode(F.array(*map(_minhash_bucket, seeds)))


def _find_skewed_buckets(
    paths: DataFrame, bucket: Column, sets_per_tree: int
) -> DataFrame:
    """Return each bucket (`family`) too large for one tree, with the number of `trees` it needs."""
    bucketed = paths.select(F.size("tokens").alias("length"), bucket.alias("family"))
    n_trees_sql = f"ceil(greatest(count(*) / {sets_per_tree}, sum(length) / {_MAX_SHINGLES_PER_TREE})) AS trees"
    return bucketed.groupBy("family").agg(F.expr(n_trees_sql)).filter("trees > 1")


def _assign_trees(
    paths: DataFrame, bucket: Column, skewed_buckets: DataFrame
) -> DataFrame:
    """Assign each set to a `tree` and replace its tokens with their prefix (`head`).

    Skewed buckets are salted across several `trees`. There are few of them, so once
    `skewed_buckets` is materialised, the lookup rarely needs a shuffle, however often a plan reads
    the result.
    """
    bucketed = paths.select(
        "*", bucket.alias("family"), F.expr("slice(tokens, 1, prefix) AS head")
    )
    tree_id = F.expr(
        "xxhash64(family, pmod(xxhash64(family, node), coalesce(trees, 1)))"
    )
    return lookup_join(
        bucketed.drop("tokens"), skewed_buckets, ["family"], "left"
    ).withColumn("tree", tree_id)


def _build_all_probes(assignments: DataFrame) -> DataFrame:
    """Pair each set with every tree that contains one of its prefix tokens.

    Any two sets are compared at most once.
    """
    prefix_tokens = assignments.withColumn("token", F.explode("head"))
    token_trees = prefix_tokens.groupBy("token", F.col("tree").alias("other")).count()
    return shuffled_lookup_join(
        prefix_tokens, token_trees, ["token"], condition=_HAS_CANDIDATES
    )


def _compute_link_counts(
    paths: DataFrame, threshold: Fraction, sets_per_tree: int, workspace: Workspace
) -> DataFrame:
    """Return each matched `node` with its component `label` and number of `links`."""
    assignments = _assign_trees(
        paths,
        _minhash_bucket(),
        workspace.store(_find_skewed_buckets(paths, _minhash_bucket(), sets_per_tree)),
    )
    forests = workspace.store(
        _join_in_trees(paths, _build_all_probes(assignments), threshold)
    )
    return _label_forests(forests).join(
        forests.groupBy("node").agg(F.sum("links").alias("links")), "node"
    )


def _build_spanning_forests(
    paths: DataFrame, threshold: Fraction, sets_per_tree: int, workspace: Workspace
) -> DataFrame:
    """Return enough (`node`, `anchor`) edges to preserve the similarity graph's components.

    Skewed buckets are partitioned into trees with two seeds, and each tree is only self-joined.
    This connects nearly all of a large cluster, and an exact join of the rest finds the missing
    edges. If no bucket is skewed, only the exact join runs.
    """
    skewed_buckets, n_skewed = workspace.store_counting(
        _find_skewed_buckets(paths, _explode_minhash_buckets(0, 1, 2), sets_per_tree)
    )
    if not n_skewed:
        probes = _build_all_probes(
            _assign_trees(paths, _minhash_bucket(), skewed_buckets)
        )
        return workspace.store(_join_in_trees(paths, probes, threshold))
    initial_assignments = _assign_trees(
        paths, _explode_minhash_buckets(1, 2), skewed_buckets
    )
    self_probes = initial_assignments.filter("trees > 1").withColumn(
        "other", F.col("tree")
    )
    initial_components = _label_forests(
        workspace.store(_join_in_trees(paths, self_probes, threshold))
    )
    large_components = (
        initial_components.groupBy("label")
        .count()
        .filter(F.col("count") >= sets_per_tree)
    )
    memberships = lookup_join(
        initial_components, workspace.store(large_components), ["label"]
    ).selectExpr("node", "label AS crowd")
    labelled_paths = paths.join(memberships, "node", "left")
    bucket = F.coalesce("crowd", _minhash_bucket())
    assignments = _assign_trees(
        labelled_paths,
        bucket,
        workspace.store(_find_skewed_buckets(labelled_paths, bucket, sets_per_tree)),
    )
    probes = _build_cross_component_probes(
        workspace.store(assignments.select("node", "crowd", "tree", "head"))
    )
    remaining_edges = workspace.store(_join_in_trees(paths, probes, threshold))
    return remaining_edges.select("node", "anchor").union(initial_components)


def _build_cross_component_probes(assignments: DataFrame) -> DataFrame:
    """Build probes like `_build_all_probes`, skipping pairs in the same known component (`crowd`).

    Each known component has dedicated trees. Sets are joined to components first and then to their
    trees, so a set skips its own component in one step.
    """
    prefix_tokens = assignments.select(
        "node", "crowd", "tree", F.explode("head").alias("token")
    )
    token_trees = prefix_tokens.groupBy(
        "token", F.expr("crowd AS host"), F.expr("tree AS other")
    ).count()
    token_components = token_trees.select("token", "host").distinct()
    component_probes = shuffled_lookup_join(
        prefix_tokens,
        token_components,
        ["token"],
        condition="(crowd = host) IS NOT TRUE",
    )
    return shuffled_lookup_join(
        component_probes, token_trees, ["token", "host"], condition=_HAS_CANDIDATES
    )


def _join_in_trees(
    paths: DataFrame, visits: DataFrame, threshold: Fraction
) -> DataFrame:
    """For each pair of trees (`tree`, `other`), join the sets (`node`) that probe each other's tree.

    Returns `node`, `links` and `anchor`, as computed by `_link_similar_sets`.
    """
    candidates = (
        visits.select("node", "tree", "other")
        .distinct()
        .join(paths.drop("prefix"), "node")
        .withColumns(
            {"low": F.least("tree", "other"), "high": F.greatest("tree", "other")}
        )
    )

    def link_group(group: pa.Table) -> pa.Table:
        return _link_similar_sets(group, threshold)

    return candidates.groupBy("low", "high").applyInArrow(
        link_group, "node LONG, links LONG, anchor LONG"
    )


def _link_similar_sets(group: pa.Table, threshold: Fraction) -> pa.Table:
    """Find the similar sets within one pair of trees.

    Returns each matched `node`, the document count of its matches (`links`), and the smallest node
    in its local component (`anchor`).
    """
    nodes, sizes, doc_counts, tree_ids, low, high = (
        group[name].to_numpy()
        for name in ("node", "n_shingles", "copies", "tree", "low", "high")
    )
    tokens = group["tokens"].combine_chunks()
    vocabulary, token_ids = np.unique(tokens.flatten().to_numpy(), return_inverse=True)
    sets = np.split(token_ids, np.cumsum(tokens.value_lengths().to_numpy())[:-1])
    build_rows = np.flatnonzero(tree_ids == low)
    probe_rows = np.flatnonzero(tree_ids == high)
    tree = PrefixTree([sets[i] for i in build_rows], sizes[build_rows], len(vocabulary))

    link_counts = np.zeros(len(nodes), np.int64)
    roots = nodes.copy()
    for build_idx, matches in tree.matches(
        [sets[i] for i in probe_rows], sizes[probe_rows], threshold
    ):
        build_idx = build_rows[build_idx]
        neighbours = probe_rows[matches]
        if low[0] == high[0]:
            neighbours = neighbours[neighbours > build_idx]
        link_counts[build_idx] += doc_counts[neighbours].sum()
        link_counts[neighbours] += doc_counts[build_idx]
        roots_to_merge = roots[np.append(neighbours, build_idx)]
        if roots_to_merge.min() != roots_to_merge.max():
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"node": nodes, "links": link_counts, "anchor": roots}).filter(
        link_counts > 0
    )


def _label_forests(forests: DataFrame) -> DataFrame:
    return label_connected_components(
        forests.selectExpr("node AS source", "anchor AS target")
    )


def _resolve_linked_sets(
    equivalent_sets: DataFrame, components: DataFrame
) -> DataFrame:
    """Return each matched set's `set_key` and `links`, with its component's minimum id and key.

    Ids may be null or duplicated, so only `least_key` is guaranteed to identify a component.
    """
    representative_components = components.withColumnRenamed("node", "leader")
    linked_sets = (
        lookup_join(equivalent_sets, representative_components, ["leader"], "left")
        .withColumn("component", F.coalesce("label", "leader"))
        .withColumn("links", F.expr("coalesce(links, 0) + twin_links"))
        .filter("links > 0")
    )
    component_keys = linked_sets.groupBy("component").agg(
        F.min("doc_id").alias("least_id"), F.min("set_key").alias("least_key")
    )
    resolved_sets = shuffled_lookup_join(linked_sets, component_keys, ["component"])
    return resolved_sets.select("set_key", "links", "least_id", "least_key")


def _assign_components_to_rows(
    rows: DataFrame, sets: DataFrame, linked_sets: DataFrame
) -> DataFrame:
    set_components = (
        sets.filter("n_shingles > 0")
        .join(linked_sets, "set_key", "left")
        .selectExpr(
            "set_key",
            "least_key",
            "coalesce(least_id, doc_id) AS least_id",
            "coalesce(links, 0) + copies - 1 AS links",
        )
    )
    return shuffled_lookup_join(
        rows, set_components.filter("links > 0"), ["set_key"], "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(least_id, doc_id) AS component_id",
        "coalesce(links, 0) AS n_links",
        "text_key",
        "coalesce(least_key, set_key) AS class_key",
    )
