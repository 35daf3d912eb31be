"""Similarity join results, in a representation that stays linear in the number of rows.

Exact duplicates form an equivalence class, which enters the join as a single `node`. Each task
aggregates a node's links into one row with the link count and the `anchor`, the root of the node's
component within that task. Individual pairs are only emitted on request.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    expr,
    inline,
    monotonically_increasing_id,
)

from shoptide.llm.spreading import join_groups, collect_salts
from shoptide.llm.tasks import Group, map_groups
from shoptide.operators.graphs import connected_components
from shoptide.workspace import materialize


class Matches(NamedTuple):
    """Matching row pairs within a tile, each listed once and sorted by the `first` row index."""

    first: np.ndarray
    second: np.ndarray
    similarities: np.ndarray


def group_exact_duplicates(
    members: DataFrame, id_col: str, *extra_aggs: Column
) -> DataFrame:
    """Materialize one row per non-null `digest`, with its `node`, `copies` and `least_id`."""
    base_aggs = (
        count("*").alias("copies"),
        F.min(id_col).alias("least_id"),
        collect_salts(id_col),
    )
    classes = (
        members.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(*base_aggs, *extra_aggs)
    )
    return materialize(classes.withColumn("node", monotonically_increasing_id()))


@dataclass(frozen=True)
class Links:
    """A similarity join's input rows (`members`), duplicate `classes` and comparison `tiles`.

    Each `tile` row has a `node` and its `copies`. `match` finds each link in exactly one tile.
    """

    row_id: str
    members: DataFrame
    classes: DataFrame
    tiles: DataFrame
    match: Callable[[Group], Matches]

    def membership(self) -> DataFrame:
        """Return each row with its `class_id`, the minimum id among rows with identical content."""
        return self._for_members(
            self.classes.selectExpr("digest", "salts", "least_id AS class_id")
        )

    def pairs(self) -> DataFrame:
        """Return each linked class pair as `first_id`, a larger `second_id` and `similarity`."""
        ids = self.classes.select("node", "least_id")
        schema = "node bigint, partners array<bigint>, similarities array<double>"
        return (
            self._from_tiles(_adjacency_lists, schema)
            .select("node", inline(arrays_zip("partners", "similarities")))
            .join(ids.toDF("node", "one"), "node")
            .join(ids.toDF("partners", "other"), "partners")
            .selectExpr(
                "least(one, other) AS first_id",
                "greatest(one, other) AS second_id",
                "similarities AS similarity",
            )
        )

    def groups(self) -> DataFrame:
        """Return each row with its degree (`n_links`, including duplicates) and `component_id`.

        `component_id` is the minimum id in the connected component; that row is flagged as `kept`.
        """
        schema = "node bigint, n_links bigint, anchor bigint"
        linked = materialize(self._from_tiles(_degrees_and_anchors, schema))
        components = connected_components(
            linked.where("node != anchor").selectExpr("node AS src", "anchor AS dst")
        )
        classes = self.classes.select("node", "digest", "salts", "copies", "least_id")
        degrees = linked.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        nodes = degrees.join(components, "node").join(
            classes.select("node", "least_id"), "node"
        )
        min_id = F.min("least_id").alias("leader")
        labels = nodes.groupBy("component").agg(min_id, collect_salts("node"))
        labelled = join_groups(nodes, labels, "component", "node").select(
            "node", "n_links", "leader"
        )
        rows = self._for_members(classes.join(labelled, "node", "left"))
        component_id = coalesce("leader", "least_id", self.row_id).cast("bigint")
        return rows.select(
            *self.members.drop("digest").columns,
            expr("coalesce(n_links, 0) + coalesce(copies - 1, 0) AS n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col(self.row_id)).alias("kept"),
        )

    def _from_tiles(
        self, to_rows: Callable[[Group, Matches], Iterator[tuple]], schema: str
    ) -> DataFrame:
        match = self.match
        return map_groups(
            self.tiles, "tile", lambda tile: to_rows(tile, match(tile)), schema
        )

    def _for_members(self, classes: DataFrame) -> DataFrame:
        return join_groups(self.members, classes, "digest", self.row_id, "left").drop(
            "digest"
        )


def _adjacency_lists(tile: Group, matches: Matches) -> Iterator[tuple]:
    nodes = tile["node"]
    offsets = np.searchsorted(matches.first, np.arange(len(nodes) + 1))
    for row in np.flatnonzero(np.diff(offsets)):
        pair_slice = slice(offsets[row], offsets[row + 1])
        yield nodes[row], nodes[matches.second[pair_slice]], matches.similarities[
            pair_slice
        ]


def _degrees_and_anchors(tile: Group, matches: Matches) -> Iterator[tuple]:
    nodes, copies = tile["node"], tile["copies"]
    num_nodes = len(nodes)
    src = matches.first
    dst = matches.second
    degrees = np.bincount(src, copies[dst], num_nodes) + np.bincount(
        dst, copies[src], num_nodes
    )
    anchors = nodes[_find_component_roots(num_nodes, src, dst)]
    linked = degrees > 0
    return zip(
        nodes[linked], degrees[linked].astype(np.int64), anchors[linked], strict=True
    )


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each node's connected component."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src_roots = roots[src[unmerged]]
        dst_roots = roots[dst[unmerged]]
        np.minimum.at(
            roots, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
