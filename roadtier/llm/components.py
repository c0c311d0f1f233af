"""Connected components of an undirected graph of links, by alternating star contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from roadtier.llm.storage import stored

_LINKS_AT_ONCE = 500_000


def star_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest links that connect the same nodes: each node with the smallest of its component."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, np.concatenate([root[left], root[right]]), np.concatenate([low, low]))
        while (root != root[root]).any():
            root = root[root]
    hung = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[hung], nodes[root[hung]]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links that lie in one task, so many at a time, by stars."""
    held: list[pa.RecordBatch] = []

    def stars() -> pa.RecordBatch:
        ends = [np.concatenate([x.column(i).to_numpy() for x in held]) for i in (0, 1)]
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in star_links(*ends)], names=["a", "b"])

    for batch in batches:
        held.append(batch)
        if sum(len(x) for x in held) >= _LINKS_AT_ONCE:
            yield stars()
            held = []
    if held:
        yield stars()


def _signed(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The stored links, and their number and checksum, taken while they are written."""
    seen = Observation()
    checksum = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("checksum")
    stars = edges.mapInArrow(_contract, "a long, b long")
    links = stored(stars.observe(seen, F.count(F.lit(1)).alias("n"), checksum), "links")
    return links, (seen.get.get("n", 0), seen.get.get("checksum"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a, b of type long).

    ``root`` is the smallest node of the component. Each pass hangs the neighbours of a node
    below its smallest neighbour, first the larger neighbours and then the smaller ones, until
    every component is a star. Before links are written, each task joins up those it holds, which
    saves most passes. The number of links never grows, a node with very many links is reduced by
    a partial aggregate, and nothing is gathered on the driver but a checksum.
    Self-links name a node without linking it. Null ends are left out.
    """
    named = edges.select("a", "b").where("a is not null and b is not null")
    links, now = _signed(named.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while now[0] and now != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        links = both.join(low.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = links.groupBy("a").agg(F.min("b").alias("low"))
        down = links.join(low.hint("merge"), "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links, now = _signed(low.select("a", F.col("low").alias("b")).unionByName(down).distinct())
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    alone = named.where("a = b").select(F.col("a").alias("node"), F.col("b").alias("root"))
    linked = links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
    return linked.unionByName(alone).groupBy("node").agg(F.min("root").alias("root"))
