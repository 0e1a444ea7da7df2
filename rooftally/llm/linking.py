"""Cluster similar sets from hash buckets with exact verification, without enumerating the pairs in each bucket.

1. Select each bucket's best-connected member as its pivot, and merge buckets that share a pivot into one
   neighbourhood. Any two colliding sets therefore share a neighbourhood, and most sets belong to only one.
2. Partition each neighbourhood into bounded-size blocks, replicating the pivot to each. A task compares the
   sets in a block and returns a spanning forest. This resolves a group of near-duplicates in linear time.
3. If a multi-block neighbourhood still has multiple components, compare the sets outside the largest component
   with all others, one block pair at a time. Every collision is checked, so no edge is missed. This step is
   quadratic only when many dissimilar sets collide.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from rooftally.llm.batches import Row, map_groups
from rooftally.llm.components import find_connected_components
from rooftally.llm.steps import store, store_with_metrics

BLOCK_SHINGLES = 16_384
# Fixed weight added to each set's shingle count to limit the number of small sets per block.
_SET_OVERHEAD = 128

# Takes the query set's sketch and size, then those of the candidates, and returns which candidates to verify.
CandidateFilter = Callable[[np.ndarray, int, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class JaccardLinker:
    """Links sets whose exact Jaccard similarity is at least `threshold`. `block_shingles` does not affect results."""

    threshold: float
    block_shingles: int = BLOCK_SHINGLES
    screen: CandidateFilter | None = None

    def roots(
        self, nodes: DataFrame, load_sets: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Map each linked `node` to its `root`, the lowest node in its connected component. Root nodes are omitted.

        `nodes` has `node`, `size` (set size) and `buckets` columns, and may contain duplicates. `load_sets` takes the
        colliding nodes and returns each `node` with its distinct `shingles`, plus its `sketch` if `screen` is set.
        """
        members = _build_neighbourhoods(nodes)
        shingle_sets = store(load_sets(members.select("node").distinct()))
        block_counts = store(
            members.groupBy("pivot").agg(self._blocks(F.sum("weight")).alias("blocks"))
        )
        roots = find_connected_components(
            self._links(_assign_pivot_tiles(members, block_counts), shingle_sets)
        )

        assignments = self._seats_across_blocks(
            members.join(block_counts.where("blocks > 1"), "pivot", "left_semi"), roots
        )
        cross_block_edges, metrics = store_with_metrics(
            self._links(assignments, shingle_sets), links=count("*")
        )
        return (
            find_connected_components(cross_block_edges.union(roots))
            if metrics["links"]
            else roots
        )

    def _blocks(self, weight: Column) -> Column:
        return ceil(weight / self.block_shingles)

    def _seats_across_blocks(self, members: DataFrame, roots: DataFrame) -> DataFrame:
        """Assign nodes to one tile per block pair in a neighbourhood, skipping pairs within its largest component."""
        labelled = members.where("node != pivot").join(roots, "node", "left")
        labelled = store(labelled.withColumn("root", coalesce("root", "node")))
        component_weights = labelled.groupBy("pivot", "root").agg(
            F.sum("weight").alias("weight")
        )
        block_layout = component_weights.groupBy("pivot").agg(
            max_by("root", struct("weight", "root")).alias("main_root"),
            self._blocks(F.max("weight")).alias("main_blocks"),
            self._blocks(F.sum("weight") - F.max("weight")).alias("stray_blocks"),
        )
        unresolved = labelled.join(
            store(block_layout.where("stray_blocks > 0")), "pivot"
        )

        is_main = col("root") == col("main_root")
        node_hash = xxhash64("pivot", "node")
        n_minor_blocks = col("stray_blocks")
        n_main_blocks = col("main_blocks")
        block_id = when(
            is_main, n_minor_blocks + pmod(node_hash, n_main_blocks)
        ).otherwise(pmod(node_hash, n_minor_blocks))
        paired_blocks = sequence(
            lit(0),
            when(is_main, n_minor_blocks).otherwise(n_minor_blocks + n_main_blocks) - 1,
        )
        block_pairs = unresolved.select(
            "pivot",
            "node",
            "root",
            block_id.alias("own"),
            explode(paired_blocks).alias("other"),
        )
        tile_id = xxhash64("pivot", least("own", "other"), greatest("own", "other"))
        return block_pairs.where("own != other").select(
            tile_id.alias("tile"), "node", "root"
        )

    def _links(self, assignments: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Return the verified edges between the roots assigned to each `tile`."""

        def find_edges(tiles: Iterator[list[Row]]) -> Iterator[Row]:
            return (edge for tile in tiles for edge in self._spanning_links(tile))

        return map_groups(
            assignments.join(shingle_sets, "node").drop("node"),
            "tile",
            find_edges,
            "a bigint, b bigint",
        )

    def _spanning_links(self, tile: list[Row]) -> Iterator[Row]:
        """Yield a spanning forest, traversing each component from its lowest root and checking only unvisited sets."""
        roots = np.array([row["root"] for row in tile])
        find_similar = self._similarity_test(tile)
        unvisited = np.ones(len(tile), bool)

        def visit(root_ids: list[int]) -> list[int]:
            newly_visited = np.flatnonzero(unvisited & np.isin(roots, root_ids))
            unvisited[newly_visited] = False
            return newly_visited.tolist()

        for start_root in np.unique(roots).tolist():
            frontier = visit([start_root])
            while frontier and unvisited.any():
                if matched_roots := np.unique(
                    roots[find_similar(frontier.pop(), np.flatnonzero(unvisited))]
                ).tolist():
                    frontier += visit(matched_roots)
                    yield from ({"a": root, "b": start_root} for root in matched_roots)

    def _similarity_test(
        self, tile: list[Row]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Build a function that returns the `candidates` similar to `query`, both given as indices into the tile."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        sizes = np.array([len(row["shingles"]) for row in tile])
        sketches = np.stack([row["sketch"] for row in tile]) if self.screen else None
        vocabulary, codes = np.unique(
            np.concatenate([row["shingles"] for row in tile]), return_inverse=True
        )
        encoded_sets = np.split(codes, np.cumsum(sizes)[:-1])

        def find_similar(query: int, candidates: np.ndarray) -> np.ndarray:
            if self.screen:
                candidates = candidates[
                    self.screen(
                        sketches[query],
                        sizes[query],
                        sketches[candidates],
                        sizes[candidates],
                    )
                ]
            if not len(candidates):
                return candidates
            in_query = np.zeros(len(vocabulary), bool)
            candidate_sizes = sizes[candidates]
            in_query[encoded_sets[query]] = True
            hits = in_query[
                np.concatenate([encoded_sets[candidate] for candidate in candidates])
            ]
            n_shared = np.add.reduceat(
                hits, np.cumsum(candidate_sizes) - candidate_sizes, dtype=np.int64
            )
            return candidates[
                threshold.denominator * n_shared
                >= threshold.numerator * (sizes[query] + candidate_sizes - n_shared)
            ]

        return find_similar


def _build_neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Return one row per colliding `node` and distinct `pivot` of its buckets, with the node's `weight`."""
    bucket_entries = nodes.select("node", "size", explode("buckets").alias("bucket"))
    bucket_sizes = store(
        bucket_entries.groupBy("bucket")
        .agg(count("*").alias("crowd"))
        .where("crowd > 1")
    )
    collisions_by_node = bucket_entries.join(bucket_sizes, "bucket").groupBy(
        "node", "size"
    )
    scored_nodes = store(
        collisions_by_node.agg(
            F.sum("crowd").alias("reach"), collect_set("bucket").alias("buckets")
        )
    )
    scored_entries = scored_nodes.select(
        "node", "size", "reach", explode("buckets").alias("bucket")
    )
    best_connected = max_by("node", struct("reach", "node"))
    pivots = scored_entries.groupBy("bucket").agg(
        best_connected.alias("pivot"), count("*").alias("n")
    )
    members = scored_entries.join(store(pivots.where("n > 1")), "bucket")
    return store(
        members.select(
            "pivot", "node", (col("size") + _SET_OVERHEAD).alias("weight")
        ).distinct()
    )


def _assign_pivot_tiles(members: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Hash-partition each neighbourhood into one tile per block, replicating the pivot to every tile."""
    hashed_block = array(pmod(xxhash64("pivot", "node"), col("blocks")))
    block_ids = when(
        col("node") == col("pivot"), sequence(lit(0), col("blocks") - 1)
    ).otherwise(hashed_block)
    assignments = members.join(block_counts, "pivot").select(
        "pivot", "node", explode(block_ids).alias("block")
    )
    return assignments.select(
        xxhash64("pivot", "block").alias("tile"), "node", col("node").alias("root")
    )
