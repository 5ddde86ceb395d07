"""Classes of linked rows: link counts from tiles of comparisons, and connected components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize

FOUND = "row long, links long, root long"


def tile_links(linked: np.ndarray, left: np.ndarray, right: np.ndarray,
               left_weight: np.ndarray, right_weight: np.ndarray, same: bool) -> list[np.ndarray]:
    """What one comparison of two blocks of rows adds: rows, their links, and a root row each.

    ``linked[i, j]`` says that row ``left[i]`` links to ``right[j]``; a row's
    links count the other's weight. ``same`` compares a block with itself.
    Rows joined by links within the tile get the same root, so that two
    numbers per row stand for all its pairs.
    """
    if same:
        np.fill_diagonal(linked, False)
    i, j = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    part = linked[np.ix_(i, j)]
    left, right = left[i], right[j]
    links = [part @ right_weight[j], left_weight[i] @ part]
    if same:
        np.fill_diagonal(part, True)  # both sides are the same rows
    roots, other = left.copy(), right.copy()
    far = np.iinfo(np.int64).max
    while len(i):
        down = np.minimum(other, np.where(part, roots[:, None], far).min(axis=0))
        up = np.minimum(roots, np.where(part, down, far).min(axis=1))
        if np.array_equal(up, roots) and np.array_equal(down, other):
            break
        roots, other = up, down
    if same:
        return [left, links[0], roots]
    return [np.concatenate(x) for x in ((left, right), links, (roots, other))]


def found_table(parts: list[list[np.ndarray]]) -> pa.Table:
    """Results of ``tile_links`` as an Arrow table with the columns of ``FOUND``."""
    columns = [np.concatenate([np.zeros(0, np.int64), *(p[k] for p in parts)]).astype(np.int64) for k in range(3)]
    return pa.table(dict(zip(("row", "links", "root"), columns)))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of the edges (``a``, ``b``), both long.

    Each round, every node moves to the neighbour, or itself, that is first in
    an order drawn anew for the round, and the graph shrinks to the nodes moved
    to; the expected number of rounds grows with the logarithm of the longest
    path. Equal components have equal numbers; an edge from a node to itself
    makes it a component of its own. Tables are written between rounds, so that
    no lineage builds up and Spark can split the joins at a node with very many
    links.
    """
    edges = materialize(edges.select("a", "b").distinct(), "edges")
    moves: list[DataFrame] = []
    while not edges.isEmpty():
        seed = F.lit(len(moves))
        both = edges.union(edges.select("b", "a")).union(edges.select("a", "a")).union(edges.select("b", "b"))
        move = materialize(both.groupBy(F.col("a").alias("node")).agg(
            F.min(F.struct(F.xxhash64("b", seed), "b"))["b"].alias("to")), "component-moves")
        moves.append(move)
        edges = materialize(
            edges.join(move.select(F.col("node").alias("a"), F.col("to").alias("a_to")), "a")
            .join(move.select(F.col("node").alias("b"), F.col("to").alias("b_to")), "b")
            .where("a_to != b_to")
            .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct(), "edges")
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    nodes = moves[0].select("node", F.col("to").alias("component"))
    for move in moves[1:]:
        nodes = (nodes.join(move.select(F.col("node").alias("component"), "to"), "component", "left")
                 .select("node", F.coalesce("to", "component").alias("component")))
    return materialize(nodes, "components")


def classes(rows: DataFrame, found: DataFrame) -> DataFrame:
    """``rows`` (``row``, ``id``, any others) with ``n_links`` and ``component_id``.

    ``found`` holds what the tiles returned. ``component_id`` is the smallest id
    that links lead to, the row's own if it has none.
    """
    found = materialize(found, "links")
    sums = found.groupBy("row").agg(F.sum("links").alias("n_links"))
    of = components(found.select(F.col("row").alias("a"), F.col("root").alias("b")))
    members = materialize(rows.join(sums, "row", "left")
                          .join(of.select(F.col("node").alias("row"), "component"), "row", "left"), "members")
    least = materialize(members.where("component is not null").groupBy("component")
                        .agg(F.min("id").alias("component_id")), "component-ids")
    return members.join(least, "component", "left").select(
        *rows.columns, F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
