"""Bit-parallel multi-source breadth-first search (BFS) from thousands of origins within one graph component.

Each origin is assigned a bit, in *blocks* of 64. A node stores one 64-bit word per block as a bitset of the origins
that reached it. Origins that arrive together cross an edge in one operation, and origin-node pairs are never materialized.

This module is pickled by value with each task, so executors do not need the package installed.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# A task batches blocks so that the bitsets across all nodes, or all edges, take at most this many 64-bit words.
MAX_WORDS = 2**21
_NEVER = -1


class _BitsetSearch:
    """Bitset search over a graph with zero-based node ids. A *cell* is the flat index ``block * n_nodes + node``."""

    def __init__(
        self,
        n_nodes: int,
        sources: np.ndarray,
        targets: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        order = np.argsort(sources)
        self.n_nodes = n_nodes
        self._targets = targets[order]
        self._lengths = lengths[order]
        self._first_edges = sources[order].searchsorted(np.arange(n_nodes + 1))

    def spread(
        self,
        visited: np.ndarray,
        cells: np.ndarray,
        words: np.ndarray,
        distances: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Propagate the bitsets ``words`` from ``cells`` at initial ``distances``, updating ``visited`` in place.

        Yields each distance with its frontier cells and their newly set bits.
        """
        frontiers, distance_heap = defaultdict(list), []
        while True:
            order = np.argsort(distances, kind="stable")
            for group in filter(
                len, np.split(order, _find_run_starts(distances[order])[1:])
            ):
                distance = int(distances[group[0]])
                if distance not in frontiers:
                    heappush(distance_heap, distance)
                frontiers[distance].append((cells[group], words[group]))
            if not distance_heap:
                return
            current_distance = heappop(distance_heap)
            cells, words = _union_bitsets_by_key(
                *map(np.concatenate, zip(*frontiers.pop(current_distance)))
            )
            words &= ~visited[cells]
            cells = cells[words != 0]
            words = words[words != 0]
            visited[cells] |= words
            yield current_distance, cells, words
            nodes = cells % self.n_nodes
            degrees = self._first_edges[nodes + 1] - self._first_edges[nodes]
            edges = np.repeat(
                self._first_edges[nodes + 1] - degrees.cumsum(), degrees
            ) + np.arange(degrees.sum())
            cells = np.repeat(cells - nodes, degrees) + self._targets[edges]
            words = np.repeat(words, degrees)
            distances = current_distance + self._lengths[edges]

    def nearest(self, origins: np.ndarray, initial_distances: np.ndarray) -> np.ndarray:
        """Return each node's minimum distance from any origin, including that origin's initial distance."""
        hops = np.full(self.n_nodes, _NEVER)
        shared_bit = np.ones(len(origins), np.uint64)
        for distance, nodes, _ in self.spread(
            np.zeros(self.n_nodes, np.uint64), origins, shared_bit, initial_distances
        ):
            hops[nodes] = distance
        return hops

    def reach(
        self, origins: np.ndarray, goals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return visited bitsets by block and node, and each origin's distance to its farthest node and its goal, if any."""
        blocks, bit_positions = np.divmod(np.arange(len(origins)), 64)
        bit_masks = np.uint64(1) << bit_positions.astype(np.uint64)
        block_offsets = blocks * self.n_nodes
        visited = np.zeros(block_offsets[-1] + self.n_nodes, np.uint64)
        max_distances = np.zeros(len(origins), np.int64)
        goal_distances = np.full(len(origins), _NEVER)
        pending = np.flatnonzero(goals != _NEVER)
        for distance, cells, words in self.spread(
            visited, block_offsets + origins, bit_masks, max_distances.copy()
        ):
            active_bits = np.zeros(blocks[-1] + 1, np.uint64)
            active_blocks, frontier_bits = _union_bitsets_by_key(
                cells // self.n_nodes, words
            )
            active_bits[active_blocks] = frontier_bits
            max_distances[active_bits[blocks] & bit_masks != 0] = distance
            reached_goal = (
                visited[block_offsets[pending] + goals[pending]] & bit_masks[pending]
                != 0
            )
            goal_distances[pending[reached_goal]], pending = (
                distance,
                pending[~reached_goal],
            )
        return visited.reshape(-1, self.n_nodes), max_distances, goal_distances


def summarize(edges: pa.Table, origins: pa.Table) -> pa.Table:
    """Return one row per node reachable from ``origins`` along ``edges``. See ``sweeps.sweep_components`` for the columns."""
    origins = origins.sort_by("mark")
    node_ids = pa.chunked_array([*edges["src"].chunks, *edges["dst"].chunks]).unique()

    def to_node_indices(nodes: pa.ChunkedArray) -> np.ndarray:
        return _to_int64_array(pc.index_in(nodes, node_ids).fill_null(_NEVER))

    sources, targets, origin_nodes, goals = map(
        to_node_indices,
        (edges["src"], edges["dst"], origins["origin"], origins["goal"]),
    )
    search = _BitsetSearch(
        len(node_ids), sources, targets, _to_int64_array(edges["length"])
    )
    sizes = np.ones(len(node_ids), np.int64)
    weights = _to_int64_array(origins["weight"].fill_null(0))
    sizes[targets] = _to_int64_array(edges["size"])
    reachable_counts, max_distances, goal_distances = (
        np.full(len(node_ids), _NEVER) for _ in range(3)
    )
    total_weight = np.zeros(len(node_ids), np.int64)
    first_origin = np.full(len(node_ids), len(origin_nodes))

    batch_size = 64 * max(MAX_WORDS // max(len(node_ids), len(edges)), 1)
    for batch_start in range(0, len(origin_nodes), batch_size):
        batch = slice(batch_start, batch_start + batch_size)
        (
            visited,
            max_distances[origin_nodes[batch]],
            goal_distances[origin_nodes[batch]],
        ) = search.reach(origin_nodes[batch], goals[batch])
        for block_start, words in zip(
            range(batch_start, len(origin_nodes), 64), visited
        ):
            block, nodes = slice(block_start, block_start + 64), np.flatnonzero(words)
            bitset_bytes = words[nodes].astype("<u8").view(np.uint8).reshape(-1, 8)
            is_reachable = np.unpackbits(
                bitset_bytes, axis=1, count=len(origin_nodes[block]), bitorder="little"
            )
            reachable_counts[origin_nodes[block]] = np.einsum(
                "n,no->o", sizes[nodes], is_reachable
            )
            total_weight[nodes] += np.einsum("no,o->n", is_reachable, weights[block])
            first_origin[nodes] = np.minimum(
                first_origin[nodes], block_start + is_reachable.argmax(axis=1)
            )

    hops = search.nearest(origin_nodes, _to_int64_array(origins["lead"]))
    reached_nodes = np.flatnonzero(hops != _NEVER)
    downstream_stats = {
        "reached": reachable_counts[reached_nodes],
        "farthest": max_distances[reached_nodes],
        "to_goal": goal_distances[reached_nodes],
    }
    downstream_stats = {
        name: pa.array(values, mask=values == _NEVER)
        for name, values in downstream_stats.items()
    }
    upstream_stats = {
        "weight": total_weight[reached_nodes],
        "mark": origins["mark"].take(first_origin[reached_nodes]),
        "hops": hops[reached_nodes],
    }
    return pa.table(
        {"node": node_ids.take(reached_nodes), **downstream_stats, **upstream_stats}
    )


def _union_bitsets_by_key(
    keys: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ``keys`` and the bitwise OR of ``words`` for each key."""
    order = np.argsort(keys, kind="stable")
    starts = _find_run_starts(keys[order])
    return keys[order[starts]], np.bitwise_or.reduceat(words[order], starts)


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_values, prepend=-1))


def _to_int64_array(values: pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy().astype(np.int64)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
