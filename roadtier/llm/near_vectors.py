"""Near-duplicate embeddings by cross-polytope hashing.

A vector is turned by fast pseudo-random rotations (sign flips and Hadamard transforms); its
bucket is the axis it then lies closest to. It is also put into the bucket of the next closest
axis. Vectors that meet in a bucket are compared exactly, and a pair that meets several times is
counted in the first bucket only, so pairs are never written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtier.llm.components import connected_components
from roadtier.llm.ngram_join import spanning_links
from roadtier.llm.storage import stored

_TILE = 2000
_ROWS_PER_CALL = 5000


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    n, width = x.shape
    step = 1
    while step < width:
        pairs = x.reshape(n, width // (2 * step), 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        step *= 2
    return x / math.sqrt(width)


def bucket_codes(vectors: np.ndarray, tables: int, rotations: int, seed: int = 0) -> np.ndarray:
    """Buckets of each row: for every table, all choices of the closest or the second closest
    axis in each of ``rotations`` rotations. Codes of different tables never coincide."""
    n, width = vectors.shape
    padded = np.zeros((n, 1 << max(1, (width - 1).bit_length())))
    padded[:, :width] = vectors
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, rotations, 3, padded.shape[1]))
    axes, codes = 2 * padded.shape[1], []
    for table in range(tables):
        choices = []
        for turn in range(rotations):
            x = padded
            for flip in signs[table, turn]:
                x = hadamard(x * flip)
            nearest = np.argpartition(-np.abs(x), 1, axis=1)[:, :2]
            choices.append(2 * nearest + (np.take_along_axis(x, nearest, 1) < 0))
        for pick in product((0, 1), repeat=rotations):
            code = np.full(n, table, np.int64)
            for axis, choice in zip(pick, choices, strict=True):
                code = code * axes + choice[:, axis]
            codes.append(code * tables + table)
    return np.stack(codes, axis=1)


def _first_common(codes: np.ndarray, left: np.ndarray, right: np.ndarray, tables: int) -> np.ndarray:
    """The first bucket that both ends of each pair are in."""
    probes = codes.shape[1] // tables
    found = np.full(len(left), -1, np.int64)
    for table in range(tables):
        own = slice(table * probes, (table + 1) * probes)
        a, b = np.sort(codes[:, own], axis=1)[left], codes[:, own][right]
        for probe in range(probes):
            hit = (found < 0) & (a[:, probe, None] == b).any(axis=1)
            found[hit] = a[hit, probe]
    return found


def _linked(vectors: np.ndarray, cell: np.ndarray, codes: np.ndarray, code: int, first: bool, threshold: float, tables: int) -> tuple[np.ndarray, np.ndarray]:
    """Similar pairs of one tile that are counted here: those of two cells, or, in the tile of a
    single cell (``first``), those inside it, whose first common bucket is this one."""
    left, right = np.nonzero(np.triu(vectors @ vectors.T >= threshold, 1))
    own = (cell[left] == cell[right]) == first
    left, right = left[own], right[own]
    own = _first_common(codes, left, right, tables) == code
    return left[own], right[own]


def _compare(threshold: float, tables: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (_, width, code, low, high), at in rows.groupby(["label", "width", "code", "low", "high"]).indices.items():
            vectors = np.concatenate(rows.embedding.to_numpy()[at]).reshape(-1, width).astype(float)
            vectors /= np.abs(vectors).max(axis=1, keepdims=True)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            codes = np.concatenate(rows.codes.to_numpy()[at]).reshape(len(at), -1)
            left, right = _linked(vectors, rows.cell.to_numpy()[at], codes, code, low == high, threshold, tables)
            if not len(left):
                continue
            copies, links = rows.copies.to_numpy()[at], np.zeros(len(at), np.int64)
            np.add.at(links, left, copies[right])
            np.add.at(links, right, copies[left])
            nodes = rows.node.to_numpy()[at]
            order = np.argsort(nodes)
            linked, root = spanning_links(nodes, left, right)
            out.append(pd.DataFrame({"a": linked, "b": root, "links": links[order][np.searchsorted(nodes[order], linked)]}))
        return pd.concat(out) if out else pd.DataFrame({"a": [], "b": [], "links": []}, dtype="int64")

    return run


def similar_vectors(vectors: DataFrame, threshold: float = 0.98, tables: int = 8) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``threshold``.

    ``vectors`` needs vec_id (long), embedding (array of float) and label; other columns are
    ignored. Only vectors with equal, non-null labels and equal lengths are compared. Vectors that
    are null, empty or zero or hold null or non-finite components link with nothing. Returns one
    row per input row: vec_id, n_links (other rows linked directly), component_id (smallest vec_id
    reachable by links), kept (vec_id = component_id). Equal vectors are one node and are linked
    with each other. The search is approximate: it never links a pair below the threshold, and
    finds nearly all pairs above it.
    """
    rows = vectors.select("vec_id", "embedding", "label")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    sound = F.coalesce(sound & F.col("label").isNotNull(), F.lit(False))
    rows = rows.withColumn("node", F.when(sound, F.xxhash64("label", "embedding")))
    distinct = stored(
        rows.where("node is not null").groupBy("node").agg(F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id")),
        "vectors",
    )
    size = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    # As many rotations as keep buckets at some hundred unrelated vectors however many there are.
    rotations = max(1, int(math.log(max(size[0], 1) / 256 + 1) / math.log(2 * (size[1] or 1) + 1)))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(batch.embedding.str.len()):
                codes = bucket_codes(np.stack(part.embedding.to_numpy()).astype(float), tables, rotations)
                yield part.assign(codes=list(codes), width=part.embedding.str.len())

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in distinct.drop("first_id").schema)
    coded = distinct.drop("first_id").mapInPandas(hashed, f"{fields}, codes array<long>, width int")
    dealt = stored(coded, "bucket-codes").withColumn("code", F.explode("codes"))
    bucket = ["label", "width", "code"]
    halves = F.when(F.count("*") <= _TILE, 1).otherwise(F.ceil(F.count("*") * 2 / _TILE)).cast("int")
    # Buckets of one vector have no pairs.
    cells = dealt.groupBy(*bucket).agg(F.count("*").alias("n"), halves.alias("cells")).where("n > 1").drop("n")
    tiled = dealt.join(cells, bucket).withColumn("cell", F.pmod("node", F.col("cells")).cast("int"))
    tiled = tiled.withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
    tiled = tiled.withColumn("low", F.least("cell", "partner")).withColumn("high", F.greatest("cell", "partner")).drop("cells", "partner")
    # Many small tiles share a task's call.
    calls = size[0] * tables * 2**rotations // _ROWS_PER_CALL + 1
    tiled = tiled.withColumn("call", F.pmod(F.xxhash64(*bucket, "low", "high"), F.lit(calls)))
    found = stored(tiled.groupBy("call").applyInPandas(_compare(threshold, tables), "a long, b long, links long"), "vector-links")

    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = distinct.select("node", "copies", "first_id").join(connected_components(found), "node", "left").join(links, "node", "left")
    groups = groups.withColumn("root", F.coalesce("root", "node"))
    firsts = groups.groupBy("root").agg(F.min("first_id").alias("component"))
    known = groups.join(firsts, "root").select("node", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.select("vec_id", "node").join(known, "node", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component", "vec_id"), F.lit(True)).alias("kept"),
    )


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings, linked where they have one label and a cosine of 0.98 or more."""
    return similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
