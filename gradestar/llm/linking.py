"""Connected components for graphs whose edges mostly form small, local clusters."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gradestar.operators.components import connected_components

LINKS_PER_TASK = 2**20


def find_connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each ``node`` to the minimum node id in its ``component``, given materialised (``high``, ``low``) edges.

    Each task first contracts its own edges into star graphs, so the distributed passes only need to merge
    components that span tasks. The minimum node of each component is omitted from the result.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= 2 * links_per_task:
                yield _contract_to_stars(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _contract_to_stars(pa.Table.from_batches(buffer))

    coalesced_edges = edges.select("high", "low").coalesce(
        edges.count() // links_per_task + 1
    )
    return connected_components(
        coalesced_edges.mapInArrow(contract_partition, "high bigint, low bigint")
    )


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.stack([edges["high"].to_numpy(), edges["low"].to_numpy()]),
        return_inverse=True,
    )
    roots = np.arange(len(nodes))
    while (
        endpoints := roots[endpoints[:, roots[endpoints[0]] != roots[endpoints[1]]]]
    ).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_leaf = roots != np.arange(len(nodes))
    return pa.record_batch({"high": nodes[is_leaf], "low": nodes[roots[is_leaf]]})
