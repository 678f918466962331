"""Connected components, within a task and across the cluster."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.distributed.components import connected_components
from tillbook.llm.tasks import Columns, map_batches, stored

# An edge list of up to 16 MB does not justify several rounds of shuffles.
MAX_LINKS_IN_A_TASK = 1_000_000


def find_connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` in the materialized edge list `links` (`a`, `b`) with the lowest node id in its `component`."""
    links = links.select("a", "b")
    if links.count() <= MAX_LINKS_IN_A_TASK:
        return stored(
            map_batches(
                links.coalesce(1), _label_components, "node long, component long"
            )
        )
    nodes = links.selectExpr("explode(array(a, b)) AS node").distinct()
    return stored(connected_components(nodes, links).select("node", "component"))


def find_component_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the lowest node id in the component of each node in `range(num_nodes)`, given edges `(a[i], b[i])`."""
    roots = np.arange(num_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        unmerged = roots[a] != roots[b]
        a, b = roots[a[unmerged]], roots[b[unmerged]]
    return roots


def _label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if endpoints := [np.stack([batch["a"], batch["b"]]) for batch in batches]:
        nodes, (a, b) = np.unique_inverse(np.hstack(endpoints))
        yield {
            "node": nodes,
            "component": nodes[find_component_roots(len(nodes), a, b)],
        }
