"""Near-duplicate document clustering using MinHash LSH buckets and star-shaped candidate edges.

1. Collapse documents with identical shingle sets into one node, so exact duplicates add no work.
2. Bucket nodes by band value and compare each only with its bucket's hub, which keeps the edge
   count linear regardless of bucket size.
3. Two nodes may be similar even if neither matches the hub, so every node left outside its
   bucket's largest component becomes a hub for the rest of the bucket. This preserves
   connectivity, and only edges that merge two components are emitted.

Every edge is verified against the full shingle sets before it merges two components.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    first,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from footfall.llm.documents import document_key, pack_columns, unpack_columns
from footfall.llm.hashing import (
    list_array,
    lengths_to_offsets,
    shingle_hashes,
    word_hashes,
)
from footfall.llm.one_permutation import LshBanding
from footfall.llm.runtime import apply_text_udf, materialize
from footfall.operators.graph import connected_components
from footfall.operators.joins import join_summary
from footfall.operators.reshape import with_column_computed_once

# Buckets are processed in tiles of about TILE_SHINGLES shingles per side (hubs and spokes). Each
# text counts as at least MIN_SHINGLES, which also bounds the number of nodes per tile.
TILE_SHINGLES = 500_000
MIN_SHINGLES = 1_000

_BUCKET_KEYS = ["band", "value"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are similar if the Jaccard similarity of their word shingles is at least ``threshold``.

    Only ASCII letters are lowercased. A text shorter than ``shingle_words`` is a single shingle.
    A text with no words has no shingles and never matches another text.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    banding: LshBanding = LshBanding()

    def sketches(self, texts: list[bytes]) -> pa.Array:
        """Return the size, 128-bit digest and MinHash signature of each text's shingle set."""
        shingle_sets = [self._hashed(text) for text in texts]
        signatures = pa.array(self.banding.signatures(shingle_sets).ravel())
        columns = {
            "size": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
            "signature": list_array(
                [self.banding.bands] * len(shingle_sets), signatures
            ),
        }
        return pa.StructArray.from_arrays(columns.values(), columns.keys())

    def confirm(self, texts: list[bytes], hub_texts: pa.Array) -> pa.Array:
        """Return whether each text matches its hub's text by exact Jaccard similarity."""
        get_shingles = lru_cache(maxsize=4)(self._shingles)
        shingle_sets = map(get_shingles, texts), map(
            get_shingles, hub_texts.to_pylist()
        )
        return pa.array(map(self._are_alike, *shingle_sets), pa.bool_())

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Compare each hub with the spokes of other components and emit one edge per merge.

        A pair is compared only in its first matching band.
        """
        band = tile["band"][0].as_py()
        max_bits = self.banding.max_differing_bits(self.threshold)
        signatures = np.stack(tile["signature"].to_numpy()).view(np.uint64)
        components = tile["component"].to_numpy().copy()
        is_spoke = tile["is_spoke"].to_numpy()
        texts = tile["text"].to_pylist()
        hash_row = cache(lambda row: self._hashed(texts[row]))
        edges = []
        for hub in np.flatnonzero(tile["is_hub"].to_numpy()):
            spokes = np.flatnonzero(is_spoke & (components != components[hub]))
            diff_bits = signatures[spokes] ^ signatures[hub]
            is_first_band = (diff_bits == 0).argmax(axis=1) == band
            spokes = spokes[
                is_first_band & (np.bitwise_count(diff_bits).sum(axis=1) <= max_bits)
            ]
            if not len(spokes):
                continue
            for spoke in spokes[
                self._overlap_enough(hash_row(hub), [hash_row(i) for i in spokes])
            ]:
                edge = components[hub], components[spoke]
                shingle_sets = map(self._shingles, (texts[hub], texts[spoke]))
                if edge[0] != edge[1] and self._are_alike(*shingle_sets):
                    edges.append(edge)
                    components[components == edge[1]] = edge[0]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["source", "target"]
        )

    def _reaches_threshold[T: (int, np.ndarray)](
        self, intersection_size: T, total_size: T
    ) -> T:
        numerator, denominator = Fraction(str(self.threshold)).as_integer_ratio()
        return denominator * intersection_size >= numerator * (
            total_size - intersection_size
        )

    def _are_alike(self, left: set, right: set) -> bool:
        return self._reaches_threshold(len(left & right), len(left) + len(right))

    def _overlap_enough(self, hub: np.ndarray, spokes: list[np.ndarray]) -> np.ndarray:
        hashes = np.concatenate(spokes)
        sizes = np.array([len(spoke) for spoke in spokes])
        in_hub = hub.take(hub.searchsorted(hashes), mode="clip") == hashes
        intersection_sizes = np.add.reduceat(
            in_hub, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return self._reaches_threshold(intersection_sizes, sizes + len(hub))

    def _hashed(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct shingle hashes of ``text``."""
        words = word_hashes(text.lower())
        hashes = np.sort(
            shingle_hashes(words, min(self.shingle_words, max(len(words), 1)))
        )
        return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )

    def is_plausible(self, left: Column, right: Column) -> Column:
        """Check that the Hamming distance between two signatures is small enough for a match."""
        bands = range(self.banding.bands)
        hamming_distance = sum(
            bit_count(left[band].bitwiseXOR(right[band])) for band in bands
        )
        return hamming_distance <= self.banding.max_differing_bits(self.threshold)


def duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return only ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in a connected component of similar texts, and that id is
    marked ``kept``. A text with no words forms its own group. A null id represents a group only if
    all of the group's ids are null. Rows that share an id are each grouped by their own text.
    """
    doc_id = col("key.doc_id")
    representative_id = col("leader.doc_id")
    return _assign_representatives(docs, config).select(
        doc_id,
        col("size").alias("n_shingles"),
        representative_id.alias("component_id"),
        doc_id.eqNullSafe(representative_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one unmodified row per group, even if rows or ids are duplicated."""
    representatives = _assign_representatives(docs, config).filter(
        col("key") == col("leader")
    )
    packed = pack_columns(docs, key=document_key()).dropDuplicates(["key"])
    return unpack_columns(
        packed.join(representatives.select("key").distinct(), "key", "left_semi")
    )


def _min_document_key(key: str) -> Column:
    return F.min(struct(col(key)["doc_id"].isNull(), col(key).alias("key")))["key"]


def _assign_representatives(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``key``, shingle set ``size`` and group representative key (``leader``)."""
    texts = docs.select(document_key().alias("key"), "text")
    schema = "size long, digest binary, signature array<long>"
    sketched = with_column_computed_once(
        texts, "sketch", apply_text_udf(docs, config.sketches, schema)
    )
    sketches = materialize(sketched.select("key", "sketch.*"))
    nodes = materialize(
        sketches.filter(col("size") > 0)
        .groupBy("digest", "size")
        .agg(
            _min_document_key("key").alias("key"), first("signature").alias("signature")
        )
        .withColumn("node", monotonically_increasing_id())
    )
    components = nodes.select("digest", "key", col("node").alias("component"))
    for merges in _compute_component_merges(nodes, texts, config):
        components = _relabel_components(components, merges)
    representatives = components.groupBy("component").agg(
        _min_document_key("key").alias("leader")
    )
    by_digest = join_summary(components, representatives, ["component"]).select(
        "digest", "leader"
    )
    return sketches.join(by_digest, "digest", "left").select(
        "key", "size", coalesce("leader", "key").alias("leader")
    )


def _relabel_components(df: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace each ``component`` with the component it was merged into."""
    joined = df.join(merges.toDF("component", "merged"), "component", "left")
    return joined.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )


def _compute_component_merges(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> list[DataFrame]:
    """Return two component mappings to apply in order: from star edges, then remaining edges."""
    members = materialize(find_candidate_buckets(nodes))
    candidate_nodes = nodes.join(members.select("node").distinct(), "node", "left_semi")
    candidates = materialize(
        texts.dropDuplicates(["key"]).join(candidate_nodes, "key").drop("key", "digest")
    )
    candidate_edges = star_edges(members)
    star_components = materialize(
        connected_components(_verify_edges(candidate_edges, candidates, config))
    )

    singletons = candidates.select("node", "size", col("node").alias("component"))
    labelled = _relabel_components(singletons, star_components)
    tiles = tile_unresolved_buckets(
        members.filter(col("node") != col("hub")).join(labelled, "node")
    )
    node_data = candidates.select("node", "signature", col("text").cast("binary"))
    tile_edges = (
        tiles.join(node_data, "node")
        .groupBy(*_BUCKET_KEYS, "row", "column")
        .applyInArrow(lambda tile: config.link_tile(tile), "source long, target long")
    )
    return [star_components, connected_components(tile_edges)]


def find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of buckets with at least two nodes, each with its bucket's ``hub``."""
    members = nodes.select("node", posexplode("signature").alias(*_BUCKET_KEYS))
    hubs = members.groupBy(*_BUCKET_KEYS).agg(
        F.min("node").alias("hub"), count("*").alias("nodes")
    )
    return join_summary(
        members, hubs.filter(col("nodes") > 1).drop("nodes"), _BUCKET_KEYS
    )


def star_edges(members: DataFrame) -> DataFrame:
    """Return the distinct hub-to-node edges, at most one per bucket member."""
    return members.filter(col("node") != col("hub")).select("hub", "node").distinct()


def tile_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Assign the members of each multi-component bucket to tiles of bounded size.

    Every node outside the largest component is a hub in one ``row`` of tiles, and every node is a
    spoke in one ``column``. Nodes in the largest component are never compared with each other, so
    the cost of a very large near-duplicate group is linear in its size.
    """
    load = F.sum(greatest("size", lit(MIN_SHINGLES))).alias("load")
    grids = (
        members.groupBy(*_BUCKET_KEYS, "component")
        .agg(load)
        .groupBy(*_BUCKET_KEYS)
        .agg(
            F.max(struct("load", "component"))["component"].alias("largest"),
            ceil((F.sum("load") - F.max("load")) / TILE_SHINGLES).alias("rows"),
            ceil(F.sum("load") / TILE_SHINGLES).alias("columns"),
        )
    )

    def make_tile(row: Column, column: Column) -> Column:
        return struct(row.alias("row"), column.alias("column"))

    outside_largest = col("component") != col("largest")
    node_row, node_column = (pmod(xxhash64("node"), dim) for dim in ("rows", "columns"))
    rows, columns = (sequence(lit(0), col(dim) - 1) for dim in ("rows", "columns"))
    spoke_tiles = transform(rows, lambda row: make_tile(row, node_column))
    hub_tiles = transform(columns, lambda column: make_tile(node_row, column))
    return (
        join_summary(members, grids.filter(col("rows") > 0), _BUCKET_KEYS)
        .select(
            "*",
            inline(
                when(outside_largest, array_union(spoke_tiles, hub_tiles)).otherwise(
                    spoke_tiles
                )
            ),
        )
        .select(
            *(*_BUCKET_KEYS, "row", "column", "node", "component"),
            (outside_largest & (col("row") == node_row)).alias("is_hub"),
            (col("column") == node_column).alias("is_spoke"),
        )
    )


def _verify_edges(
    edges: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the edges whose texts are similar. Partitions by node, not by hub, to avoid skew."""
    hubs = candidates.select("node", "signature", "text").toDF(
        "hub", "hub_signature", "hub_text"
    )
    pairs = edges.join(hubs, "hub").join(candidates, "node")
    pairs = pairs.filter(config.is_plausible(col("hub_signature"), col("signature")))
    is_similar = apply_text_udf(
        pairs, config.confirm, "boolean", col("hub_text").cast("binary")
    )
    edge_cols = col("hub").alias("source"), col("node").alias("target")
    return (
        with_column_computed_once(pairs, "alike", is_similar)
        .filter("alike")
        .select(*edge_cols)
    )
