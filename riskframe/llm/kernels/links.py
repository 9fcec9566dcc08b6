"""Connected-component kernels for the rows within a single task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from riskframe.llm.kernels.arrays import group_numbers, run_starts

LINKS_SCHEMA = "id long, other long"
TILE_KEYS = ("group", "low", "high")

# Takes a batch and returns a vectorised predicate that checks whether (left, right) row index pairs are linked.
LinkPredicate = Callable[
    [pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]
]


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node 0, 1, ... of an undirected graph with the smallest node in its connected component."""
    parent = np.arange(num_nodes)
    while (is_unmerged := parent[left] != parent[right]).any():
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return parent


def as_stars(links: pa.RecordBatch) -> list:
    """Rewrite each connected component as a star graph, linking its other ids to its minimum id."""
    ids, endpoints = np.unique(
        np.append(links["id"].to_numpy(), links["other"].to_numpy()),
        return_inverse=True,
    )
    component_ids = ids[
        label_components(len(ids), endpoints[: len(links)], endpoints[len(links) :])
    ]
    return [ids[ids != component_ids], component_ids[ids != component_ids]]


def spanning_links(test: LinkPredicate, batch: pa.RecordBatch) -> list:
    """Return enough links to connect all matching rows between the ``low`` and ``high`` blocks of each tile.

    Rows must be sorted by tile and ``block``. Each iteration processes all tiles at once, comparing each
    tile's first pending row with its later rows. Pairs already connected according to ``label`` are
    skipped, so a large cluster of similar rows costs one comparison per row.
    """
    is_linked = test(batch)
    ids, block, low, high = (
        batch[name].to_numpy() for name in ("id", "block", "low", "high")
    )
    tile = group_numbers(batch, TILE_KEYS)
    unique_labels, component = np.unique(batch["label"].to_numpy(), return_inverse=True)
    links = []
    pending = np.arange(len(batch))
    while len(pending):
        is_tile_start = run_starts(tile[pending])
        probe = pending[is_tile_start][np.cumsum(is_tile_start) - 1]
        is_unmerged = (block[probe] == low[probe]) & (
            component[probe] != component[pending]
        )
        is_candidate = is_unmerged & (block[pending] == high[pending])
        pairs = np.stack([probe[is_candidate], pending[is_candidate]])
        pairs = pairs[:, is_linked(*pairs)]
        links.append(ids[pairs])
        component = label_components(len(unique_labels), *component[pairs])[component]
        pending = pending[
            ~is_tile_start
            & (np.bincount(tile[pending], is_unmerged) > 0)[tile[pending]]
        ]
    return list(np.concatenate(links, axis=1))
