"""Whitening of embeddings along their leading principal components.

The components are eigenvectors of the covariance matrix, found by the Jacobi-Davidson method. The
matrix itself is never formed: Spark multiplies it with a few vectors at a time, in one pass over the
centred rows. Only matrices of the embeddings' width by a few columns reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtier.llm.storage import stored

_VALUES_PER_BLOCK = 1 << 18
_INNER_STEPS = 4
#: A pair has converged when its residual is this part of the largest eigenvalue.
_CONVERGED = 2.0**-44

Product = Callable[[np.ndarray], np.ndarray]


def minimal_residual(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """MINRES for several symmetric systems side by side, one column each, from a start at zero.

    The few basis vectors are kept, which spares the usual recurrence and its rounding errors.
    """
    size = np.linalg.norm(right, axis=0)
    basis = [right / size]
    steps = min(steps, len(right))
    reduced = np.zeros((right.shape[1], steps + 1, steps))
    for j in range(steps):
        following = product(basis[j])
        for i, known in enumerate(basis):
            reduced[:, i, j] = (known * following).sum(axis=0)
            following = following - known * reduced[:, i, j]
        reduced[:, j + 1, j] = np.linalg.norm(following, axis=0)
        basis.append(following / np.maximum(reduced[:, j + 1, j], np.finfo(float).tiny))
    target = np.eye(steps + 1)[0]
    weights = [np.linalg.lstsq(m, target * s, rcond=None)[0] for m, s in zip(reduced, size, strict=True)]
    return sum(b * w for b, w in zip(basis, np.transpose(weights)))


def leading_eigenpairs(product: Product, width: int, count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric positive matrix, falling, and their eigenvectors.

    Each round adds to a subspace one correction for every pair that has not converged; pairs that
    have are locked: they stay in the subspace and get no more corrections.
    """
    space = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, min(2 * count, width))))[0]
    image = product(space)
    while True:
        values, turn = np.linalg.eigh((space.T @ image + image.T @ space) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        if space.shape[1] > 6 * count:  # keep the best part of a subspace that has grown large
            turn = turn[:, : 2 * count]
        space, image = space @ turn, image @ turn
        values, found = values[:count], space[:, :count]
        residual = image[:, :count] - found * values
        going = np.linalg.norm(residual, axis=0) > _CONVERGED * values[0]
        if not going.any() or space.shape[1] == width:
            return values, found

        def projected(x: np.ndarray) -> np.ndarray:
            return x - found @ (found.T @ x)

        corrections = minimal_residual(lambda x: projected(product(x) - x * values[going]), -projected(residual[:, going]), _INNER_STEPS)
        for _ in range(2):
            corrections = corrections / np.linalg.norm(corrections, axis=0)
            corrections = corrections - space @ (space.T @ corrections)
        new, sizes, _ = np.linalg.svd(corrections, full_matrices=False)
        new = new[:, sizes > 1e-8 * sizes[0]][:, : width - space.shape[1]]
        space, image = np.hstack([space, new]), np.hstack([image, product(new)])


def _as_blocks(width: int):
    """Many vectors to a row, as whole numbers."""
    rows = max(1, _VALUES_PER_BLOCK // width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.slice(at, rows)
                # Beyond 2^52, a double has no fractions to cut off.
                values = np.clip(np.floor(1024 * np.asarray(part.column(1).flatten(), np.float64)), -(2.0**52), 2.0**52)
                x = values.astype(np.int64) + 100_000
                yield pa.RecordBatch.from_arrays([pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())), pa.array([x.tobytes()])], names=["ids", "x"])

    return run


def _summed(blocks: DataFrame, width: int, of_block: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of a small matrix that ``of_block`` makes from each block of whole numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for x in batch.column(0):
                part = of_block(np.frombuffer(x.as_buffer(), np.int64).reshape(-1, width))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), *map(pa.array, total.T.copy())], names=["row", *[f"c{i}" for i in range(total.shape[1])]])

    columns = of_block(np.zeros((1, width), np.int64)).shape[1]
    fields = ", ".join(["row long", *[f"c{i} {kind}" for i in range(columns)]])
    sums = blocks.select("x").mapInArrow(run, fields).groupBy("row").agg(*[F.sum(f"c{i}") for i in range(columns)])
    return np.array([r[1:] for r in sorted(sums.collect())])


def whiten(vectors: DataFrame, count: int = 8) -> DataFrame:
    """Whitened coordinates of all vectors along up to ``count`` principal components.

    ``vectors`` needs vec_id (long) and embedding (array of float); other columns are ignored. Each
    entry c counts as floor(1024 c) + 100000. Returns a row for each vector and component: vec_id,
    component (from 1, by falling variance), n (vectors), deviation (exact sum of (n x - S)^2 with
    S the sum over all vectors; null beyond a long), whitened, explained (share of all variance) and
    identity_error (how far the covariance of all whitened values is from the identity at most).

    Left out are vectors that are null or empty, hold null or non-finite entries, or differ in length
    from most others (of equally common lengths, the longest counts). Components without variance are
    left out too, so that equal vectors alone give no rows. Repeated rows count each time.
    """
    spark = vectors.sparkSession
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "embedding").where(sound & (F.size("embedding") > 0))
    common = rows.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    result = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if common is None:
        return spark.createDataFrame([], result)
    width, n = common
    blocks = stored(rows.where(F.size("embedding") == width).mapInArrow(_as_blocks(width), "ids array<long>, x binary"), "vector-blocks")
    passes = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sums = _summed(passes, width, lambda x: x.sum(axis=0)[:, None], "long")[:, 0]
        whole, part = sums // n, sums % n / n

        def centred(x: np.ndarray) -> np.ndarray:
            return (x - whole) - part

        def product(q: np.ndarray) -> np.ndarray:
            return _summed(passes, width, lambda x: (c := centred(x)).T @ (c @ q)) / n

        total = _summed(passes, width, lambda x: (centred(x) ** 2).sum(axis=0)[:, None]).sum() / n
        if not total:
            return spark.createDataFrame([], result)
        values, axes = leading_eigenpairs(product, width, min(count, width))
        some = values > width * np.finfo(float).eps * values[0]
        values, axes = values[some], axes[:, some]
        scaled = axes / np.sqrt(values)
        spread = _summed(passes, width, lambda x: (w := centred(x) @ scaled).T @ w) / n
    finally:
        passes.unpersist()
    error = float(np.abs(spread - np.eye(len(values))).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, data in zip(*batch.columns, strict=True):
                x = np.frombuffer(data.as_buffer(), np.int64).reshape(-1, width)
                away = n * x - sums  # wraps around as its squares do, so a sum that fits is exact
                fits = ((n * centred(x)) ** 2).sum(axis=1) < 2.0**63
                columns = [
                    pa.array(np.repeat(np.array(ids.as_py(), object), len(values)), pa.int64()),
                    pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(x))),
                    pa.array(np.repeat((away * away).sum(axis=1), len(values)), mask=np.repeat(~fits, len(values))),
                    pa.array((centred(x) @ scaled).ravel()),
                    pa.array(np.tile(values / total, len(x))),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "component", "deviation", "whitened", "explained"])

    found = blocks.mapInArrow(run, "vec_id long, component int, deviation long, whitened double, explained double")
    return found.select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their eight leading components."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
