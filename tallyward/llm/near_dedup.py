"""Near-duplicate document detection using MinHash LSH with tensored banding.

Each document gets several short MinHash signatures, or *half-bands* (``halves``), and each pair of half-bands
is the key of one hash table (Andoni and Indyk, E2LSH). For example, 32 half-bands of 4 hashes give 496 tables
with 8-hash keys, for which standard banding would compute 3,968 hashes instead of 128.

Documents that share a bucket are candidates, and edges are verified against their full shingle sets. The result
is the same as verifying every candidate pair, but a bucket is never expanded into all its pairs:

1. Identical shingle sets are collapsed into one node.
2. Each node is compared with its *hub*, the most central node in its buckets. This connects a cluster of
   duplicates in one pass.
3. If a bucket still spans several components, a node can link to another component only through shingles that
   also occur outside its own. Nodes with enough such shingles are compared with the nodes assigned to the hubs
   found in their buckets. Comparisons run in tiles of bounded size and emit only edges that merge components.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    desc,
    explode,
    expr,
    monotonically_increasing_id,
    posexplode,
)

from tallyward.functions.expressions import named_columns
from tallyward.llm.components import connected_components
from tallyward.llm.frames import (
    wrap_rows_with_key,
    select_keyed_texts,
    limit_arrow_batches,
    with_ordered_id,
    find_duplicate_values,
)
from tallyward.llm.hashing import (
    hash_words,
    mix64,
    prefix_sums,
    salt_hashes,
    split_batches,
)
from tallyward.operators.relational import broadcast_if_small, first_per_key
from tallyward.sources.scratch import Stage, materialize, staging

_SHINGLE_BATCH_SIZE = 2048
_DOC_ID_ORDER = ["doc_id NULLS LAST", "row_key"]


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH settings. Documents match if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent``. Candidates must share two of their ``halves`` half-bands, each made of
    ``hashes_per_half`` hashes. ``tile_shingles`` bounds memory use per comparison and does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    halves: int = 32
    hashes_per_half: int = 4
    tile_shingles: int = 250_000

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two documents with this similarity share no bucket."""
        collision_prob = similarity**self.hashes_per_half
        return (1 - collision_prob) ** self.halves + self.halves * collision_prob * (
            1 - collision_prob
        ) ** (self.halves - 1)

    def similar(self, overlap: str, left_size: str, right_size: str) -> str:
        """Build a SQL predicate that checks whether sets with these sizes and overlap meet the Jaccard threshold."""
        return f"100L * {overlap} >= {self.percent:d}L * ({left_size} + {right_size} - {overlap})"


def find_near_duplicates(
    documents: DataFrame, hashing: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per input row.

    Words are split on ASCII whitespace, A-Z is lowercased, and shingles are compared by 64-bit hash.
    A text shorter than a shingle counts as one shingle. Null or blank texts have no shingles and never match.
    ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``. Rows that
    share an id are each evaluated on their own text. ``component_id`` is null only if all ids in the component are.
    """
    return _assign_components(documents, hashing).select(
        "doc_id",
        "n_shingles",
        "component_id",
        *named_columns(kept="doc_id <=> component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, hashing: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return exactly one full row per :func:`find_near_duplicates` component, choosing the smallest id."""
    canonical_keys = (
        _assign_components(documents, hashing)
        .filter("row_key = survivor")
        .select("row_key")
    )
    canonical_rows = wrap_rows_with_key(documents).join(
        canonical_keys, "row_key", "left_semi"
    )
    return first_per_key(
        canonical_rows, ["row_key"], ["xxhash64(to_json(document))"]
    ).select("document.*")


def _assign_components(documents: DataFrame, hashing: MinHashConfig) -> DataFrame:
    """Assign each row its ``component_id`` and the key of that component's canonical row (``survivor``)."""
    limit_arrow_batches(documents.sparkSession)
    texts = select_keyed_texts(documents)
    schema = "row_key string, doc_id long, n_shingles long, set_key binary, halves array<long>"
    with staging(documents.sparkSession) as stage:
        signatures = stage(
            texts.mapInArrow(partial(_compute_signatures, hashing), schema)
        )
        distinct_sets = stage(
            first_per_key(signatures, ["set_key"], _DOC_ID_ORDER).withColumn(
                "set_id", monotonically_increasing_id()
            )
        )
        nodes = stage(
            with_ordered_id(
                stage(_filter_shared_half_bands(distinct_sets)),
                "node",
                [desc("centrality"), "row_key"],
            )
        )
        labeled_nodes = _label_components(
            nodes, stage(_build_shingle_table(texts, nodes, hashing)), hashing, stage
        )

        labeled_sets = distinct_sets.join(
            labeled_nodes.select("set_key", "label"), "set_key", "left"
        )
        canonical_docs = first_per_key(labeled_nodes, ["label"], _DOC_ID_ORDER).select(
            "label", *named_columns(head="struct(doc_id, row_key)")
        )
        component_lookup = labeled_sets.join(
            broadcast_if_small(canonical_docs), "label", "left"
        ).select(
            "set_key",
            *named_columns(
                component_id="coalesce(head.doc_id, doc_id)",
                survivor="coalesce(head.row_key, row_key)",
            ),
        )
        return materialize(
            signatures.drop("halves")
            .join(stage(component_lookup), "set_key")
            .drop("set_key")
        )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    for words in hash_words(texts, lower=True).by_text():
        n_shingles = max(len(words) - shingle_words + 1, 1)
        shingles = words[:n_shingles]
        for offset in range(1, min(shingle_words, len(words))):
            shingles = (
                shingles * np.uint64(0xD1342543DE82EF95)
                + words[offset : offset + n_shingles]
            )
        shingles = np.sort(mix64(shingles))
        yield np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )


def _compute_signatures(
    hashing: MinHashConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each text's shingle count, shingle set digest and MinHash half-bands."""
    n_hashes = hashing.halves * hashing.hashes_per_half
    seeds = mix64(np.arange(1, n_hashes + 1, dtype=np.uint64))[:, None]
    multipliers = seeds.astype(np.uint32) | np.uint32(1)
    increments = (seeds >> np.uint64(32)).astype(np.uint32)
    for batch in split_batches(batches):
        shingle_sets = list(_shingle_sets(batch["text"], hashing.shingle_words))
        signatures = np.full(
            (len(shingle_sets), n_hashes), np.iinfo(np.uint32).max, np.uint32
        )
        for signature, shingles in zip(signatures, shingle_sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = multipliers * shingles[
                    start : start + _SHINGLE_BATCH_SIZE
                ].astype(np.uint32)
                permuted += increments
                np.minimum(signature, permuted.min(axis=1), out=signature)
        half_bands = salt_hashes(
            signatures.astype(np.uint64), np.arange(n_hashes)
        ).reshape(len(shingle_sets), hashing.halves, -1)
        # Empty sets must not match each other, so hash the row key instead of the shingles.
        digest_inputs = (
            s.tobytes() or key.encode()
            for s, key in zip(shingle_sets, batch["row_key"].to_pylist())
        )
        yield pa.record_batch(
            {
                "row_key": batch["row_key"],
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "set_key": pa.array(
                    map(xxhash.xxh3_128_digest, digest_inputs), pa.binary()
                ),
                "halves": pa.array(
                    list(half_bands.sum(axis=2).view(np.int64)), pa.list_(pa.int64())
                ),
            }
        )


def _filter_shared_half_bands(distinct_sets: DataFrame) -> DataFrame:
    """Return the sets that could share a bucket, keeping only the half-bands that also occur in another set.

    Any other half-band would only produce singleton buckets. ``centrality`` sums the number of sets sharing
    each half-band, so it is highest for the original document in a cluster of duplicates.
    """
    half_bands = distinct_sets.filter("n_shingles > 0").select(
        "set_id", explode("halves").alias("half")
    )
    shared_half_bands = half_bands.join(
        _prepare_shuffle_lookup(find_duplicate_values(half_bands, "half")), "half"
    )
    half_bands_by_set = shared_half_bands.groupBy("set_id").agg(
        *named_columns(
            halves="sort_array(collect_list(half))", centrality="sum(occurrences)"
        )
    )
    return distinct_sets.drop("halves").join(
        half_bands_by_set.filter("size(halves) > 1"), "set_id"
    )


def _prepare_shuffle_lookup(lookup: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a lookup that grows with the corpus, materializing it so AQE can split skewed keys."""
    return materialize(lookup).hint("merge")


def _assign_lsh_buckets(nodes: DataFrame, *columns: str) -> DataFrame:
    """Return one row per node and ``bucket``, with one bucket for each pair of the node's half-bands."""
    half_bands = nodes.select(
        *columns, "halves", posexplode("halves").alias("place", "half")
    )
    pairs = half_bands.select(
        *columns,
        "half",
        expr("explode(slice(halves, place + 2, size(halves))) AS second"),
    )
    return pairs.select(*columns, *named_columns(bucket="xxhash64(half, second)"))


def _build_shingle_table(
    texts: DataFrame, nodes: DataFrame, hashing: MinHashConfig
) -> DataFrame:
    """Compute the full set of ``shingles`` for each node."""

    def compute_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = [
                s.view(np.int64)
                for s in _shingle_sets(batch["text"], hashing.shingle_words)
            ]
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "shingles": pa.array(shingle_sets, pa.list_(pa.int64())),
                }
            )

    node_texts = texts.join(
        broadcast_if_small(nodes.select("row_key", "node")), "row_key"
    ).select("node", "text")
    return first_per_key(node_texts, ["node"], ["node"]).mapInArrow(
        compute_shingles, "node long, shingles array<long>"
    )


def _label_components(
    nodes: DataFrame, shingles: DataFrame, hashing: MinHashConfig, stage: Stage
) -> DataFrame:
    """Return the nodes that share a bucket, with their ``hub`` and connected component ``label``."""
    node_buckets = _assign_lsh_buckets(nodes, "node")
    bucket_hubs = (
        node_buckets.groupBy("bucket")
        .agg(*named_columns(hub="min(node)", size="count(*)"))
        .filter("size > 1")
        .drop("size")
    )
    node_hubs = stage(
        node_buckets.join(_prepare_shuffle_lookup(bucket_hubs), "bucket")
        .groupBy("node")
        .agg(*named_columns(hub="min(hub)"))
    )

    def label_nodes(roots: DataFrame) -> DataFrame:
        nodes_with_roots = nodes.join(node_hubs, "node").join(roots, "node", "left")
        return stage(
            nodes_with_roots.select(
                *nodes.columns, "hub", *named_columns(label="coalesce(root, node)")
            )
        )

    roots = connected_components(
        _filter_similar_pairs(
            node_hubs.filter("hub < node").toDF("node", "other"), shingles, hashing
        )
    )
    labeled_nodes = label_nodes(roots)
    merge_candidates = stage(_find_merge_candidates(labeled_nodes, shingles, hashing))
    merge_edges = materialize(
        _find_cross_component_links(
            stage(_assign_candidates_to_hubs(merge_candidates, hashing)),
            shingles,
            hashing,
        )
    )
    if merge_edges.isEmpty():
        return labeled_nodes
    return label_nodes(
        connected_components(
            merge_edges.unionByName(roots.withColumnRenamed("root", "other"))
        )
    )


def _filter_similar_pairs(
    pairs: DataFrame, shingles: DataFrame, hashing: MinHashConfig
) -> DataFrame:
    """Return the (``node``, ``other``) pairs whose full shingle sets meet the Jaccard threshold."""
    pairs = broadcast_if_small(pairs)
    other_ids = broadcast_if_small(pairs.select("other").distinct())
    # Materializing this side forces a new shuffle, which lets AQE split the skewed partitions of a very large cluster.
    other_shingles = materialize(
        shingles.toDF("other", "other_shingles").join(other_ids, "other", "left_semi")
    )
    shingle_pairs = shingles.join(pairs, "node").join(other_shingles, "other")
    size_columns = named_columns(
        common="size(array_intersect(shingles, other_shingles))",
        own="size(shingles)",
        theirs="size(other_shingles)",
    )
    similar_pairs = shingle_pairs.select("node", "other", *size_columns).filter(
        hashing.similar("common", "own", "theirs")
    )
    return similar_pairs.select("node", "other")


def _find_merge_candidates(
    labeled_nodes: DataFrame, shingles: DataFrame, hashing: MinHashConfig
) -> DataFrame:
    """Return the nodes that could still link to another component, with their ``reach``.

    ``reach`` counts a node's shingles that also occur in another component, an upper bound on its overlap with
    any node outside its own. This prunes documents that only share a passage without comparing them pairwise.
    """

    def filter_cross_component(df: DataFrame, column: str) -> DataFrame:
        flagged_keys = df.groupBy(column).agg(
            *named_columns(mixed="min(label) < max(label)")
        )
        return df.join(
            _prepare_shuffle_lookup(flagged_keys.filter("mixed").select(column)),
            column,
            "left_semi",
        )

    unresolved_nodes = (
        filter_cross_component(
            _assign_lsh_buckets(labeled_nodes, "node", "label"), "bucket"
        )
        .select("node", "label")
        .distinct()
    )
    node_shingles = shingles.join(broadcast_if_small(unresolved_nodes), "node")
    shared_shingles = filter_cross_component(
        node_shingles.select("node", "label", explode("shingles").alias("shingle")),
        "shingle",
    )
    overlap_bounds = shared_shingles.groupBy("node").agg(
        *named_columns(reach="count(*)")
    )
    return labeled_nodes.join(overlap_bounds, "node").filter(
        hashing.similar("reach", "n_shingles", "reach")
    )


def _assign_candidates_to_hubs(
    candidates: DataFrame, hashing: MinHashConfig
) -> DataFrame:
    """Assign each node to its own ``hub``, and as a probe (``visitor``) to every hub with a possible match in its buckets."""
    node_buckets = _assign_lsh_buckets(
        candidates, "node", "label", "n_shingles", "reach", "hub"
    )
    hub_stats = node_buckets.groupBy("bucket", "hub").agg(
        *named_columns(
            first_label="min(label)",
            least_shingles="min(n_shingles)",
            most_reach="max(reach)",
        )
    )
    can_match_expr = hashing.similar(
        "least(reach, most_reach)", "n_shingles", "least_shingles"
    )
    possible_matches = (
        node_buckets.drop("hub")
        .join(broadcast_if_small(hub_stats), "bucket")
        .filter(f"first_label < label AND {can_match_expr}")
    )
    columns = ["hub", "node", "label", "n_shingles"]
    probes = possible_matches.select(
        *columns, *named_columns(visitor="true")
    ).distinct()
    return candidates.select(*columns, *named_columns(visitor="false")).unionByName(
        probes
    )


def _find_cross_component_links(
    assignments: DataFrame, shingles: DataFrame, hashing: MinHashConfig
) -> DataFrame:
    """Find (``node``, ``other``) edges between component labels by comparing each hub's probes with its members.

    Both sides are split into blocks of about ``tile_shingles`` shingles, and a task compares one pair of blocks at a time.
    """
    block_count_exprs = {
        name: f"ceil(sum(if({condition}, n_shingles, 0)) / {hashing.tile_shingles:d})"
        for name, condition in (("rows", "visitor"), ("columns", "NOT visitor"))
    }
    grid_sizes = broadcast_if_small(
        assignments.groupBy("hub")
        .agg(*named_columns(**block_count_exprs))
        .filter("rows > 0")
    )
    row_tiles_expr = "transform(sequence(0, columns - 1), column -> pmod(xxhash64(node), rows) * columns + column)"
    column_tiles_expr = "transform(sequence(0, rows - 1), row -> row * columns + pmod(xxhash64(node), columns))"
    node_tiles = assignments.join(grid_sizes, "hub").select(
        *assignments.columns,
        *named_columns(tiles=f"if(visitor, {row_tiles_expr}, {column_tiles_expr})"),
    )
    tiles = shingles.join(broadcast_if_small(node_tiles), "node").select(
        "hub", explode("tiles").alias("tile"), "label", "visitor", "shingles"
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        edges = np.array(
            list(_find_tile_links(tile.sort_by("visitor"), hashing.percent)), np.int64
        ).reshape(-1, 2)
        return pa.table({"node": edges[:, 0], "other": edges[:, 1]})

    return tiles.groupBy("hub", "tile").applyInArrow(
        compare_tile, "node long, other long"
    )


def _find_tile_links(
    tile: pa.Table, threshold_percent: int
) -> Iterator[tuple[int, int]]:
    """Yield an edge for each merge of two labels in a tile. Hub members must be sorted before probes."""
    shingle_sets = tile["shingles"].combine_chunks()
    labels = tile["label"].to_numpy().copy()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    n_members = tile["visitor"].to_pylist().count(False)
    offsets = prefix_sums(sizes)
    encoded = shingle_sets.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    in_probe = np.zeros(len(encoded.dictionary), bool)
    for probe_idx in range(n_members, len(labels)):
        if (labels[:n_members] == labels[probe_idx]).all():
            continue
        probe_codes = codes[offsets[probe_idx] : offsets[probe_idx + 1]]
        in_probe[probe_codes] = True
        overlap = np.add.reduceat(
            in_probe[codes[: offsets[n_members]]], offsets[:n_members], dtype=np.int64
        )
        in_probe[probe_codes] = False
        is_match = 100 * overlap >= threshold_percent * (
            sizes[:n_members] + sizes[probe_idx] - overlap
        )
        min_label, *merged_labels = np.union1d(
            labels[:n_members][is_match], labels[probe_idx]
        )
        labels[np.isin(labels, merged_labels)] = min_label
        yield from ((label, min_label) for label in merged_labels)
