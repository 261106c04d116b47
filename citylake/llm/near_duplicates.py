"""Near-duplicate document detection with a MinHash LSH forest.

Documents with identical shingle sets are first collapsed into one *node*. Each tree of the forest
sorts the nodes by a different rotation of their MinHash signature. A *bucket* (the ``region``
column) is a range of a tree whose nodes share the same leading values. A node's candidates are its
neighbours in sort order with a long enough common prefix: the whole bucket if it is small, or a
longer prefix if it is large. Every candidate pair is verified against the full shingle sets.

Longer prefixes would miss edges inside a large bucket, so large buckets that still contain several
components are resolved by exact comparison. An edge is therefore missed only if its nodes share no
bucket. With the default forest, the false negative rate is 3 in a million at a similarity of 0.8,
and 7 in a billion at 0.85.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylake.functions.arrays import let
from citylake.llm import arrays
from citylake.llm.columns import (
    document_key,
    select_one_row_per_key,
    with_struct_fields,
    salted_join_lookup,
)
from citylake.operators.components import connected_components
from citylake.runtime import get_shuffle_partitions
from citylake.sources.paths import stored, compute_and_store

# Tree levels below the bucket. A node's path takes one byte from a signature value per level.
_TREE_DEPTH = 7
# Minimum shingle count charged per node when sizing blocks, which also bounds the nodes per block.
_MIN_WEIGHT = 1000
_NODES_PER_BUNDLE = 64
_SHINGLES_PER_BATCH = 1 << 10
_BUNDLE_SCHEMA = (
    "components array<long>, sizes array<long>, shingles array<long>, holders binary"
)


@dataclass(frozen=True)
class LshForestConfig:
    """Similarity threshold and LSH index parameters for near-duplicate detection.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``min_percent``. In each of the ``trees``, the nodes of a bucket share ``min_depth``
    signature values. A bucket is large if it has more than ``leaf_size`` nodes, and it is sorted in
    slices of about ``slice_size``. Large buckets are compared exactly in blocks of about
    ``block_shingles`` shingles.
    """

    shingle_words: int = 5
    min_percent: int = 80
    trees: int = 32
    min_depth: int = 5
    leaf_size: int = 8
    slice_size: int = 500
    block_shingles: int = 2_000_000
    seed: int = 0

    def shingles(self, texts: list[bytes]) -> pa.Array:
        shingle_sets = self._sets(texts)
        values = pa.array(np.concatenate(shingle_sets).view(np.int64))
        return arrays.to_list_array(values, [len(s) for s in shingle_sets])

    def sketch(self, texts: list[bytes]) -> pa.Array:
        """Return each text's shingle count, shingle set digest, and bucket and path per tree."""
        shingle_sets = self._sets(texts)
        signatures = self._signatures(shingle_sets)
        rotations = np.arange(self.trees) * self.min_depth
        buckets = np.tile(
            np.arange(self.trees, dtype=np.uint64), (len(shingle_sets), 1)
        )
        paths = np.zeros_like(buckets)
        for depth in range(self.min_depth + _TREE_DEPTH):
            values = signatures.take(rotations + depth, axis=1, mode="wrap")
            if depth < self.min_depth:
                buckets = arrays.mix64(buckets * arrays.HASH_MULTIPLIER + values)
            else:
                paths = paths << 8 | values & 0xFF

        def to_per_tree_lists(values: np.ndarray) -> pa.Array:
            flat = pa.array(values.ravel().view(np.int64))
            return arrays.to_list_array(flat, [self.trees] * len(shingle_sets))

        fields = {
            "n_shingles": pa.array([len(s) for s in shingle_sets]),
            "digest": pa.array(
                [hashlib.blake2b(s, digest_size=16).digest() for s in shingle_sets]
            ),
            "region": to_per_tree_lists(buckets),
            "path": to_per_tree_lists(paths),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    def _sets(self, texts: list[bytes]) -> list[np.ndarray]:
        words = arrays.TokenizedTexts([text.lower() for text in texts])
        return words.shingle_sets(words.hashes(), self.shingle_words)

    def _signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        sizes = np.array([len(s) for s in shingle_sets])
        values = np.concatenate(shingle_sets).astype(np.uint32)
        non_empty = np.flatnonzero(sizes)
        starts = arrays.counts_to_offsets(sizes)[non_empty]
        shape = self.trees * self.min_depth, 2
        permutations = np.random.default_rng(self.seed).integers(
            1 << 32, size=shape, dtype="u4"
        )
        signatures = np.zeros((len(shingle_sets), len(permutations)), np.uint64)
        permuted = np.empty_like(values)
        for i, (multiplier, offset) in enumerate(permutations):
            np.multiply(values, multiplier | 1, out=permuted)
            permuted += offset
            signatures[non_empty, i] = np.minimum.reduceat(permuted, starts)
        return signatures

    def bridges(
        self, block_pairs: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """For each block pair, yield a spanning forest of the components its matches connect."""
        for blocks in (pair for batch in block_pairs for pair in zip(*batch.columns)):
            left, right = (block.values for block in blocks)
            ids = [
                bundles.field("components").flatten().to_numpy()
                for bundles in (left, right)
            ]
            adjacency = self._links(left, right) & np.not_equal.outer(*ids)
            components, indices = np.unique(np.concatenate(ids), return_inverse=True)
            roots = np.arange(len(components))
            for row in np.flatnonzero(adjacency.any(axis=1)):
                adjacent_roots = roots[indices[len(adjacency) :][adjacency[row]]]
                roots[np.isin(roots, adjacent_roots)] = roots[indices[row]]
            changed = components[roots] != components
            yield pa.record_batch(
                [components[changed], components[roots][changed]], ["node", "other"]
            )

    def _links(self, left: pa.StructArray, right: pa.StructArray) -> np.ndarray:
        """Return a boolean matrix of the set pairs in two blocks that meet the threshold.

        Exact intersection sizes are computed as a product of incidence matrices.
        """
        sizes, shingles = (
            [bundles.field(name).flatten().to_numpy() for bundles in (left, right)]
            for name in ("sizes", "shingles")
        )
        common = np.intersect1d(*shingles)
        deficit = self.min_percent * np.add.outer(*sizes)
        for start in range(0, len(common), _SHINGLES_PER_BATCH):
            batch = common[start : start + _SHINGLES_PER_BATCH]
            overlaps = (
                _build_incidence_matrix(left, batch)
                @ _build_incidence_matrix(right, batch).T
            )
            deficit -= (100 + self.min_percent) * overlaps.astype(np.int32)
        return deficit <= 0

    def is_enough(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets of these sizes sharing ``overlap`` shingles meet the threshold."""
        return 100 * overlap.cast("long") >= self.min_percent * (
            size + other_size - overlap
        )


def _pack_bundle(nodes: pa.Table) -> pa.Table:
    """Encode similar shingle sets as their distinct shingles plus a set-membership bitmap."""
    shingle_sets = nodes["shingles"].combine_chunks()
    shingles, indices = np.unique(
        shingle_sets.flatten().to_numpy(), return_inverse=True
    )
    membership = np.zeros((len(shingles), len(nodes)), bool)
    membership[indices, pc.list_parent_indices(shingle_sets).to_numpy()] = True
    bundle = {
        "block": nodes["block"][0].as_py(),
        "components": nodes["component"].to_numpy(),
        "sizes": nodes["size"].to_numpy(),
        "shingles": shingles,
        "holders": np.packbits(membership, axis=1).tobytes(),
    }
    return pa.Table.from_pylist([bundle])


def _build_incidence_matrix(
    bundles: pa.StructArray, shingles: np.ndarray
) -> np.ndarray:
    """Build a 0/1 matrix with a row per set in ``bundles`` and a column per shingle."""

    def unpack_bundle(bundle: pa.StructScalar) -> np.ndarray:
        vocab = bundle["shingles"].values.to_numpy()
        idx = np.searchsorted(vocab, shingles).clip(max=len(vocab) - 1)
        bits = np.frombuffer(bundle["holders"].as_buffer(), np.uint8).reshape(
            len(vocab), -1
        )
        return np.unpackbits(bits[idx], 1, len(bundle["sizes"])).T & (
            vocab[idx] == shingles
        )

    return np.vstack([*map(unpack_bundle, bundles)]).astype(np.float32)


def find_near_duplicates(
    docs: DataFrame, forest: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text with fewer words than a
    shingle has one shingle; a null or blank text has none and matches nothing. ``component_id`` is
    the smallest id in the document's connected component, and ``kept`` is true for rows with that
    id. Null ids sort last. Texts are never truncated, duplicate rows each get a result, other
    columns are dropped, and empty input gives empty output.
    """
    return compute_and_store(_find_connected_components, docs, forest).select(
        "key.doc_id",
        "n_shingles",
        F.col("leader.doc_id").alias("component_id"),
        F.col("key.doc_id").eqNullSafe(F.col("leader.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, forest: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Keep exactly one full row, with the smallest id, per ``find_near_duplicates`` group."""

    def get_canonical_keys() -> DataFrame:
        return (
            _find_connected_components(docs, forest)
            .filter(F.col("key") == F.col("leader"))
            .select("key")
        )

    return select_one_row_per_key(
        docs, document_key(), compute_and_store(get_canonical_keys).hint("merge")
    )


def _find_connected_components(docs: DataFrame, forest: LshForestConfig) -> DataFrame:
    """Return each document's ``key``, ``n_shingles`` and its group's canonical key (``leader``)."""
    sketch_type = "n_shingles long, digest binary, region array<long>, path array<long>"
    sketch = arrays.map_texts(F.col("text"), forest.sketch, sketch_type)
    texts = docs.select(document_key().alias("key"), "text")
    sketches = stored(with_struct_fields(texts, sketch).drop("text"))

    sort_key = F.struct(F.col("key.doc_id").isNull().alias("is_nameless"), "key")
    # Materialize the node ids so that recomputation after an executor loss cannot change them.
    nodes = stored(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest", F.col("n_shingles").alias("size"))
        .agg(
            F.min(sort_key).alias("senior"),
            *[F.first(name).alias(name) for name in ("region", "path")],
        )
        .withColumn("node", F.monotonically_increasing_id())
    )

    labels = _link_nodes(nodes, texts, forest)
    members = nodes.select("node", "senior").join(labels, "node")
    min_keys = stored(members.groupBy("component").agg(F.min("senior").alias("first")))
    canonical_keys = nodes.join(
        labels.join(min_keys, "component"), "node", "left"
    ).select(
        F.col("digest").alias("key"),
        F.coalesce("first", "senior")["key"].alias("leader"),
    )
    return salted_join_lookup(
        sketches.select("key", "n_shingles", "digest"),
        F.col("digest"),
        canonical_keys.hint("merge"),
        lambda match: {"leader": F.coalesce(match["leader"], "key")},
    )


def _link_nodes(
    nodes: DataFrame, texts: DataFrame, forest: LshForestConfig
) -> DataFrame:
    """Assign a ``component`` to every ``node`` that shares a bucket with another node."""
    lsh_index = stored(_build_lsh_forest(nodes, forest))
    candidates = nodes.join(lsh_index.select("node").distinct(), "node").select(
        "node", "senior.key"
    )
    shingles = arrays.map_texts(F.col("text"), forest.shingles, "array<long>")
    shingle_sets = stored(
        texts.dropDuplicates(["key"])
        .join(candidates.hint("merge"), "key")
        .select("node", shingles.alias("shingles"))
    )

    large_bucket_nodes = stored(_find_large_bucket_members(lsh_index))
    edges = _verify_pairs(
        _generate_candidate_pairs(lsh_index, large_bucket_nodes), shingle_sets, forest
    )
    labels = stored(connected_components(shingle_sets.select("node"), edges))
    return (
        labels
        if large_bucket_nodes.isEmpty()
        else _merge_large_bucket_components(
            large_bucket_nodes, labels, shingle_sets, forest
        )
    )


def _build_lsh_forest(nodes: DataFrame, forest: LshForestConfig) -> DataFrame:
    """Build the LSH index, with one row per node and tree, excluding singleton buckets.

    ``depth`` is the first level below the bucket at which at most ``leaf_size`` nodes share the
    node's path prefix. ``neighbours`` are the subsequent nodes in sort order with that prefix.
    """
    entries = nodes.select("node", "size", F.inline(F.arrays_zip("region", "path")))
    bucket_sizes = (
        nodes.select(F.explode("region").alias("region")).groupBy("region").count()
    )
    n_slices = F.ceil(F.col("count") / forest.slice_size)
    members = entries.join(
        stored(bucket_sizes.filter(F.col("count") > 1)), "region"
    ).withColumns(
        {
            "slice": F.pmod(F.xxhash64("node", "region"), n_slices),
            "is_crowded": F.col("count") > forest.leaf_size,
        }
    )

    window = Window.partitionBy("region", "slice").orderBy("path", "node")
    overflow_depth = _common_prefix_depth(
        F.col("path"), F.lead("path", forest.leaf_size).over(window)
    )
    leaf_depth = F.max("overfull").over(window.rowsBetween(-forest.leaf_size, 0)) + 1
    next_nodes = F.collect_list(F.struct("path", "node", "size"))

    def is_candidate(other: Column) -> Column:
        passes_size_filter = forest.is_enough(
            F.least("size", other["size"]), F.col("size"), other["size"]
        )
        return passes_size_filter & (
            _common_prefix_depth(F.col("path"), other["path"]) >= F.col("depth")
        )

    def with_prefix_depth(other: Column) -> Column:
        prefix_depth = _common_prefix_depth(F.col("path"), other["path"])
        return F.struct(prefix_depth.alias("levels"), other["node"].alias("node"))

    return (
        members.withColumn("overfull", overflow_depth)
        .withColumns(
            {
                "depth": F.least(F.coalesce(leaf_depth, F.lit(0)), F.lit(_TREE_DEPTH)),
                "neighbours": next_nodes.over(window.rowsBetween(1, forest.leaf_size)),
            }
        )
        .withColumn(
            "neighbours",
            F.transform(F.filter("neighbours", is_candidate), with_prefix_depth),
        )
        .select("region", "is_crowded", "node", "size", "depth", "neighbours")
    )


def _common_prefix_depth(path: Column, other_path: Column) -> Column:
    diff_bits = path.bitwiseXOR(other_path)
    prefix_depth = F.when(diff_bits == 0, _TREE_DEPTH)
    for suffix_len in range(1, _TREE_DEPTH + 1):
        prefix_depth = prefix_depth.when(
            diff_bits < 1 << 8 * suffix_len, _TREE_DEPTH - suffix_len
        )
    return prefix_depth


def _find_large_bucket_members(lsh_index: DataFrame) -> DataFrame:
    """Return the nodes in large buckets, with their ``regions``, ``nearest`` neighbour and ``hub``.

    The nearest neighbour has the longest common prefix in any tree. The hub is the node with the
    greatest total depth in those buckets. Among edited copies of a document, that is the one
    closest to the original.
    """
    large_bucket_entries = lsh_index.filter("is_crowded")
    hubs = stored(
        large_bucket_entries.withColumn(
            "depth", F.sum("depth").over(Window.partitionBy("node"))
        )
        .groupBy("region")
        .agg(F.max(F.struct("depth", "node")).alias("hub"))
    )
    return (
        large_bucket_entries.join(hubs, "region")
        .groupBy("node", "size")
        .agg(
            F.max("hub")["node"].alias("hub"),
            F.max(F.array_max("neighbours"))["node"].alias("nearest"),
            F.collect_list("region").alias("regions"),
        )
    )


def _generate_candidate_pairs(
    lsh_index: DataFrame, large_bucket_nodes: DataFrame
) -> DataFrame:
    """Pair each node with all neighbours in small buckets, and its hub and nearest in large ones."""
    small_bucket_pairs = lsh_index.filter(~F.col("is_crowded")).select(
        "node", F.explode("neighbours.node")
    )
    large_bucket_pairs = large_bucket_nodes.select(
        "node", F.explode(F.array("hub", "nearest"))
    )
    pairs = (
        small_bucket_pairs.union(large_bucket_pairs)
        .toDF("node", "other")
        .filter(F.col("node") != F.col("other"))
    )
    return pairs.select(F.least(*pairs.columns), F.greatest(*pairs.columns)).toDF(
        *pairs.columns
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, forest: LshForestConfig
) -> DataFrame:
    """Return the distinct ``pairs`` whose exact Jaccard similarity meets the threshold."""
    overlap = F.size(F.array_intersect("shingles", "others"))
    sizes = F.size("shingles").cast("long"), F.size("others")
    return (
        pairs.distinct()
        .join(shingle_sets.hint("merge"), "node")
        .join(shingle_sets.toDF("other", "others").hint("merge"), "other")
        .filter(let(overlap, lambda n_common: forest.is_enough(n_common, *sizes)))
        .select(pairs.columns)
    )


def _merge_large_bucket_components(
    large_bucket_nodes: DataFrame,
    labels: DataFrame,
    shingle_sets: DataFrame,
    forest: LshForestConfig,
) -> DataFrame:
    """Merge components that are connected by any matching pair within a large bucket.

    Only nodes outside a bucket's largest component need to probe for matches. Each hub's probe
    nodes and remaining candidates are partitioned into blocks. A probe block is compared with
    every block it shares a bucket with, once across all trees. Nodes in a large bucket have nearly
    the same shingles, so blocks are shuffled as bitmap-encoded bundles, at about one bit per node
    and shingle. Node pairs are never materialized as rows.
    """
    candidates = compute_and_store(
        _find_merge_candidates, large_bucket_nodes, labels, shingle_sets, forest
    )
    is_probe = F.size("asks_in") > 0
    if candidates.filter(is_probe).isEmpty():
        return labels

    candidates = candidates.withColumn("family", F.xxhash64("hub", is_probe))
    n_blocks = F.ceil(
        F.sum(F.greatest("size", F.lit(_MIN_WEIGHT))) / forest.block_shingles
    )
    n_bundles = n_blocks * F.ceil(F.count("*") / n_blocks / _NODES_PER_BUNDLE)
    count_aggs = n_blocks.alias("blocks"), n_bundles.alias("bundles")
    block_assignments = (
        candidates.join(stored(candidates.groupBy("family").agg(*count_aggs)), "family")
        .withColumn("bundle", F.pmod(F.xxhash64("node"), "bundles"))
        .withColumn("block", F.xxhash64("family", F.col("bundle") % F.col("blocks")))
    )
    blocks = stored(
        block_assignments.select("block", "bundle", "component", "size", "shingles")
        .groupBy("block", "bundle")
        .applyInArrow(_pack_bundle, f"block long, {_BUNDLE_SCHEMA}")
        .groupBy("block")
        .agg(F.collect_list(F.struct("components", "sizes", "shingles", "holders")))
        .toDF("block", "bundles")
    )

    probe_blocks, target_blocks = (
        block_assignments.select(
            F.explode(buckets_col).alias("region"), F.col("block").alias(role)
        ).distinct()
        for buckets_col, role in [("asks_in", "asking"), ("regions", "asked")]
    )
    ordered_pair = F.least("asking", "asked").alias("one"), F.greatest(
        "asking", "asked"
    ).alias("other")
    component_edges = (
        probe_blocks.join(target_blocks, "region")
        .select(*ordered_pair)
        .distinct()
        .join(blocks.toDF("one", "ones").hint("merge"), "one")
        .join(blocks.toDF("other", "others").hint("merge"), "other")
        .repartition(get_shuffle_partitions(labels.sparkSession), "one", "other")
        .select("ones", "others")
        .mapInArrow(
            lambda block_pairs: forest.bridges(block_pairs), "node long, other long"
        )
    )
    merged = connected_components(labels.toDF("member", "node"), component_edges)
    return stored(merged.select(F.col("member").alias("node"), "component"))


def _find_merge_candidates(
    large_bucket_nodes: DataFrame,
    labels: DataFrame,
    shingle_sets: DataFrame,
    forest: LshForestConfig,
) -> DataFrame:
    """Return the nodes that could still match another component in one of their buckets.

    Only ``shingles`` that also occur in another component can contribute to such a match. This
    bound prunes the many documents that merely share a passage, without any pairwise comparison.
    """
    members = large_bucket_nodes.join(labels, "node")
    node_shingles = members.join(shingle_sets.hint("merge"), "node").select(
        "node", "component", F.explode("shingles").alias("shingle")
    )
    spans_components = (F.min("component") < F.max("component")).alias("is_mixed")
    shared_shingles = stored(
        node_shingles.groupBy("shingle")
        .agg(spans_components)
        .filter("is_mixed")
        .select("shingle")
    )
    shared_by_node = (
        node_shingles.join(shared_shingles, "shingle", "left_semi")
        .groupBy("node")
        .agg(F.collect_list("shingle").alias("shingles"), F.count("*").alias("shared"))
    )
    candidates = stored(
        members.join(shared_by_node.hint("merge"), "node").filter(
            forest.is_enough(F.col("shared"), F.col("size"), F.col("shared"))
        )
    )
    bucket_entries = candidates.withColumn("region", F.explode("regions")).drop(
        "regions", "shingles"
    )

    largest_component = F.max(F.struct("nodes", "component"))["component"]
    mixed_buckets = stored(
        bucket_entries.groupBy("region", "component")
        .agg(F.count("*").alias("nodes"), F.min("size").alias("size"))
        .groupBy("region")
        .agg(
            spans_components,
            largest_component.alias("largest"),
            F.min("size").alias("least_size"),
        )
        .filter("is_mixed")
    )
    probe_bucket = F.when(F.col("component") != F.col("largest"), F.col("region"))
    return (
        bucket_entries.join(mixed_buckets, "region")
        .filter(forest.is_enough(F.col("shared"), F.col("size"), F.col("least_size")))
        .groupBy("node", "component", "hub", "size")
        .agg(
            F.collect_list("region").alias("regions"),
            F.collect_list(probe_bucket).alias("asks_in"),
        )
        .join(candidates.select("node", "shingles").hint("merge"), "node")
    )
