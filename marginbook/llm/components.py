"""Distributed connected components for graphs of any size, with a bounded number of edges per task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from marginbook.functions.lineage import checkpoint
from marginbook.llm.groups import compute_group_count, hash_bucket, apply_per_group

EDGE_SCHEMA = "node long, parent long"


def connected_components(links: DataFrame, links_per_task: int = 2**20) -> DataFrame:
    """Given ``node, parent`` edges, map each node to the smallest node in its component. Roots are omitted.

    Each iteration hash-partitions the edges, contracts each group's components to stars, and repoints each
    edge to its grandparent (pointer jumping). Edges are partitioned by their larger endpoint to avoid skew at
    the root of a large component. The first iteration uses both endpoints, since any node may still be a hot key.
    """
    links = checkpoint(links)
    partition_keys = ("node", "parent")
    while True:
        num_groups = compute_group_count(links.count(), links_per_task)
        stars = apply_per_group(
            links.select("node", "parent", hash_bucket(num_groups, *partition_keys)),
            num_groups,
            _contract_to_stars,
            EDGE_SCHEMA,
        )
        if num_groups == 1:
            return checkpoint(stars)
        stars = checkpoint(stars.distinct())
        grandparents = (
            stars.groupBy("node")
            .agg(F.min("parent").alias("grandparent"))
            .withColumnRenamed("node", "parent")
        )
        grandparents = checkpoint(grandparents)
        links = checkpoint(stars.join(grandparents, "parent", "left"))
        partition_keys = ("node",)
        if (
            links.filter("grandparent IS NOT NULL").isEmpty()
            and stars.count() == grandparents.count()
        ):
            return stars
        links = links.select("node", coalesce("grandparent", "parent").alias("parent"))


def _contract_to_stars(links: pa.Table) -> dict:
    nodes, endpoints = np.unique(
        [links["node"].to_numpy(), links["parent"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root_indices = np.flatnonzero(roots != np.arange(len(nodes)))
    return {"node": nodes[non_root_indices], "parent": nodes[roots[non_root_indices]]}
