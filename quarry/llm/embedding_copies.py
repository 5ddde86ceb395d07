"""Link embeddings of high cosine similarity by int8 tile products.

Vectors are dealt into blocks of near neighbours, and each pair of blocks is one
task: a tile. A vector goes only to blocks that can hold a partner of it, by the
triangle inequality over angles to a few pivot vectors. A tile multiplies 8-bit roundings of the vectors, whose error is bounded by each
vector's own rounding error. Only pairs that the bound leaves open are computed
again in double precision, so the result is exact. A tile returns a count and a
root per linked vector, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import links, tables
from quarry.session import materialize

BLOCK = 4096       # vectors in a block
STRIPE = 512       # rows of a tile multiplied at a time
OPEN_PAIRS = 1 << 16  # pairs computed again at a time
PIVOTS = 1024      # vectors around which the others are gathered, at most
SLACK = 1e-6       # radians, above the rounding error of an angle


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Integers from -127 to 127, the factor back, and the length of what rounding lost.

    The integers are held as float32, in which products of up to 1,000
    components sum without error; longer vectors use float64.
    """
    factor = np.abs(unit).max(axis=1, keepdims=True) / 127
    whole = np.rint(unit / factor)
    lost = np.linalg.norm(unit - whole * factor, axis=1) * (1 + 1e-9) + 1e-12
    return whole.astype(np.float32 if unit.shape[1] <= 1000 else np.float64), factor[:, 0], lost


def cosine_links(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Whether each pair of unit vectors has a dot product of at least ``threshold``."""
    (qa, fa, ea), (qb, fb, eb) = quantise(a), quantise(b)
    out = np.zeros((len(a), len(b)), bool)
    for i in range(0, len(a), STRIPE):
        rows = slice(i, i + STRIPE)
        near = qa[rows] @ qb.T
        near *= fa[rows, None].astype(near.dtype)
        near *= fb.astype(near.dtype)
        # |a.b - near| <= |a'||b - b'| + |a - a'||b|, and float32 scaling loses below 1e-6.
        widest = (1 + ea[rows].max()) * eb.max() + ea[rows].max() + 1e-6
        r, c = np.nonzero(near >= threshold - widest)
        value = near[r, c].astype(float)
        bound = (1 + ea[rows][r]) * eb[c] + ea[rows][r] + 1e-6
        sure = value - bound >= threshold
        out[r[sure] + i, c[sure]] = True
        left = ~sure & (value + bound >= threshold)
        r, c = r[left] + i, c[left]
        for k in range(0, len(r), OPEN_PAIRS):
            p, q = r[k:k + OPEN_PAIRS], c[k:k + OPEN_PAIRS]
            out[p, q] = np.einsum("ij,ij->i", a[p], b[q]) >= threshold
    return out


def unit_vectors(column: pa.ListArray, width: int) -> np.ndarray:
    """The vectors of ``column``, all ``width`` long, scaled to length 1."""
    value = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)
    value /= np.abs(value).max(axis=1, keepdims=True)  # so that no square overflows
    return value / np.linalg.norm(value, axis=1, keepdims=True)


def by_width(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Slices of ``batch`` whose vectors have one width, with that width and the unit vectors."""
    widths = batch["width"].to_numpy()
    for width in np.unique(widths):
        at = np.flatnonzero(widths == width)
        for i in range(0, len(at), STRIPE):
            part = batch.take(pa.array(at[i:i + STRIPE]))
            yield int(width), part, unit_vectors(part["vector"], width)


def chain(pivots: np.ndarray) -> np.ndarray:
    """``pivots`` in an order in which each follows one that is near."""
    near, order = pivots @ pivots.T, [0]
    left = np.ones(len(pivots), bool)
    for _ in pivots[1:]:
        left[order[-1]] = False
        order.append(int(np.where(left, near[order[-1]], -np.inf).argmax()))
    return pivots[order]


def deal(rows: DataFrame, threshold: float) -> DataFrame:
    """``rows`` (``row``, ``vector``) with the tiles (``width``, ``low``, ``high``) that each takes part in.

    Every vector joins the cell of its nearest pivot, and the cells, in a chain
    of near neighbours, are cut into blocks of about ``BLOCK`` vectors, so that
    many equal vectors fill several blocks. If two vectors link, the angle of
    one to the other's pivot is at most the link's angle plus the radius of that
    cell; blocks without such a cell are left out. Vectors that share no
    neighbourhood structure still meet in every pair of blocks.
    """
    rows = rows.select("row", F.size("vector").alias("width"), "vector")
    wanted = min(PIVOTS, 1 + 4 * rows.count() // BLOCK)
    pivots: dict[int, np.ndarray] = {}
    for batch in rows.orderBy(F.xxhash64("row")).limit(wanted).toArrow().to_batches():
        for width, _, unit in by_width(batch):
            pivots[width] = np.unique(np.concatenate([pivots.get(width, unit), unit]), axis=0)
    pivots = {width: chain(unit) for width, unit in pivots.items()}

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, part, unit in by_width(batch):
                # Without a pivot of their width, vectors form one cell that is near everything.
                near = unit @ pivots[width].T if width in pivots else np.full((len(unit), 1), -1.0)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(near.argmax(axis=1), pa.int32()),
                     pa.array(np.arccos(np.clip(near.max(axis=1), -1, 1)))], names=[*part.schema.names, "cell", "angle"])

    item = rows.schema["vector"].dataType.simpleString()
    gathered = materialize(rows.mapInArrow(gather, f"row long, width int, vector {item}, cell int, angle double"), "cells")
    # One row per cell: at most one for each pivot and for each width without any.
    cells = gathered.groupBy("width", "cell").agg(F.count("*").alias("n"), F.max("angle").alias("radius")).toPandas()
    link = np.arccos(np.clip(threshold, -1, 1)) + SLACK
    plan = {}
    for width, group in cells.sort_values("cell").groupby("width"):
        end = group["n"].cumsum().to_numpy()
        reach = group["radius"].to_numpy() + link
        plan[int(width)] = (group["cell"].to_numpy(), end - group["n"].to_numpy(), end,
                            np.where(reach < np.pi, np.cos(np.minimum(reach, np.pi)), -2.0))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, part, unit in by_width(batch):
                cell, start, end, least = plan[width]
                own = np.searchsorted(cell, part["cell"].to_numpy())
                block = (start[own] + part["hash"].to_numpy() % (end - start)[own]) // BLOCK
                near = unit @ pivots[width][cell].T if width in pivots else np.ones((len(unit), 1))
                # Blocks from the first to the last of every cell in reach, by steps up and down.
                steps = np.zeros((len(unit), end[-1] // BLOCK + 2), np.int32)
                for k in range(len(cell)):
                    reached = near[:, k] >= least[k]
                    steps[reached, start[k] // BLOCK] += 1
                    steps[reached, (end[k] - 1) // BLOCK + 1] -= 1
                r, other = np.nonzero(steps.cumsum(axis=1))
                others = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(r, np.arange(len(unit) + 1)), pa.int32()), pa.array(other, pa.int32()))
                yield pa.RecordBatch.from_arrays([part["row"], part["width"], part["vector"], pa.array(block, pa.int32()), others],
                                                 names=["row", "width", "vector", "block", "others"])

    hashed = gathered.withColumn("hash", F.xxhash64("row"))
    return (hashed.mapInArrow(assign, f"row long, width int, vector {item}, block int, others array<int>")
            .select("width", "block", "row", "vector", F.explode("others").alias("other"))
            .select("width", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    "block", "row", "vector"))


def link_embeddings(vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """One row per row of ``vectors``: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors of equal length link when their cosine is at least ``threshold``.
    Null, empty and zero vectors and those with a null or non-finite component
    link with nothing. Rows that repeat an id are vectors of their own; other
    columns are not read. ``kept`` marks the smallest id of a component.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(usable & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = materialize(vectors.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.when(usable, F.col(vector_col)).alias("vector")), "vectors")
    dealt = deal(rows.where("vector is not null"), threshold)

    def compare(tile: pa.Table) -> pa.Table:
        width, low, high = (tile[c][0].as_py() for c in ("width", "low", "high"))
        value = unit_vectors(tile["vector"].combine_chunks(), width)
        row, left = tile["row"].to_numpy(), tile["block"].to_numpy() == low
        right = left if low == high else ~left
        if not (left.any() and right.any()):
            return links.found_table([])
        linked = cosine_links(value[left], value[right], threshold)
        ones = [np.ones(side.sum(), np.int64) for side in (left, right)]
        return links.found_table([links.tile_links(linked, row[left], row[right], *ones, low == high)])

    found = dealt.groupBy("width", "low", "high").applyInArrow(compare, links.FOUND)
    return links.classes(rows.select("row", "id"), found).select(
        F.col("id").alias(id_col), "n_links", "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def embedding_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of the embeddings linked by a cosine of at least 0.9."""
    return link_embeddings(tables.read(spark, tables_dir, "embeddings"))
