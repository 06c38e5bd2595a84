"""Near-duplicate vectors by cosine, from tiles compared along the principal axes.

Equal vectors are brought together and sorted along the first principal axis in one shuffle, then stored in tiles. Every
tile meets all others where it is read, so what is on disk grows with the vectors and not with the pairs. Two tiles are
compared if their ranges come close enough: first by the leading axes, where the others can add at most the product of the
two vectors' remaining lengths, then, for the few pairs left, by the whole vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.llm.workers import table
from cratedig.operators.graph import components
from cratedig.session import Materializer, ensure_importable

COSINE = 0.95
TILE = 10_000  # vectors in a tile at most
CELLS = 2**22  # components in a tile at most, for very long vectors
STRIP = 256  # vectors of one tile that are compared with the other at a time
LEADING = 16  # axes along which all pairs are compared
ROUGH = 1e-5  # for rounding along the leading axes, in single precision
CLOSE = 1e-12  # products so near the threshold are summed anew, each in the same order


def _filled(column: pa.Array, width: int, kind: str) -> np.ndarray:
    """Vectors filled up with zeros to ``width``, and in one more place how many components each has."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width + 1), kind)
    out[:, :width][np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    out[:, width] = lengths
    return out + 0  # -0.0 becomes 0.0


def _unit(filled: np.ndarray) -> np.ndarray:
    """The vectors scaled to length 1, in double precision. Equal vectors give equal results wherever they stand."""
    x = filled[:, :-1].astype("f8")
    x /= np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """The axes of all vectors' second moments, largest first, as columns. Only sums by pair of dimensions are collected."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for start in range(0, batch.num_rows, STRIP):
                x = _unit(_filled(batch.column(0).slice(start, STRIP), width, "f8"))
                total += x.T @ x
        yield pa.record_batch([pa.array(np.arange(width * width)), pa.array(total.ravel())], names=["cell", "value"])

    sums = vectors.select("vector").mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    moments = np.zeros(width * width)
    for row in sums.collect():
        moments[row["cell"]] = row["value"]
    return np.linalg.eigh(moments.reshape(width, width))[1][:, ::-1].copy()


def _leading(x: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Unit vectors along the leading axes, and the length of what is left: products of these are never below the cosine."""
    lead = x @ axes[:, :LEADING]
    rest = np.sqrt(np.maximum(0, 1 - (lead * lead).sum(axis=1, keepdims=True)))
    return np.hstack([lead, rest]).astype("f4")


def linked(a: np.ndarray, b: np.ndarray, axes: np.ndarray, cosine: float, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers (i, j) of all pairs of unit vectors with a cosine of at least ``cosine``, strip by strip of ``a``.

    If both tiles are the same, only pairs with i < j are given.
    """
    lead_a, lead_b = _leading(a, axes), _leading(b, axes)
    for start in range(0, len(a), STRIP):
        near = lead_a[start : start + STRIP] @ lead_b.T >= np.float32(cosine - ROUGH)
        i, j = np.divmod(np.flatnonzero(near), len(b))
        if same:
            i, j = i[i + start < j], j[i + start < j]
        if i.size > near.size // 16:  # a dense group: all products cost less than lists of pairs
            products = (a[start : start + STRIP] @ b.T)[i, j]
        else:
            products = np.einsum("ij,ij->i", a[start + i], b[j])
        i += start
        exact = products >= cosine
        close = np.flatnonzero(np.abs(products - cosine) <= CLOSE)
        for part in np.split(close, range(TILE, close.size, TILE)):
            exact[part] = (a[i[part]] * b[j[part]]).sum(axis=1) >= cosine
        if exact.any():
            yield i[exact], j[exact]


def _roots(i: np.ndarray, j: np.ndarray, nodes: int) -> np.ndarray:
    """For each node the smallest node that the links (i, j) lead to."""
    roots = np.arange(nodes)
    while True:
        before = roots.copy()
        np.minimum.at(roots, i, before[j])
        np.minimum.at(roots, j, before[i])
        roots = roots[roots]
        if (roots == before).all():
            return roots


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Each vector's number of links, component (the smallest vec_id that links lead to), and whether it is that one.

    ``vectors`` has vec_id and embedding. Two vectors of equal length link if their cosine, in double precision, is at
    least ``cosine``. A vector that is null, empty or zero, or has a null, infinite or NaN component, links with nothing,
    nor does a row without vec_id. Equal vectors are compared as one. Repeated rows stay and link with one another.
    """
    spark = vectors.sparkSession
    ensure_importable(spark)
    keep = Materializer(spark, "embeddings")
    single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    kind, stored_as = ("<f4", "array<float>") if single else ("<f8", "array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != math.inf))
    sound = F.coalesce(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(stored_as).alias("vector"))
    usable = rows.where(sound)
    width = usable.agg(F.max(F.size("vector"))).first()[0] or 1
    axes = principal_axes(usable, width)
    reach = math.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-6  # how far apart linked vectors can be along any axis
    most = max(1, min(TILE, CELLS // width))

    def along(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, most):
                part = batch.slice(start, most)
                filled = _filled(part.column(0), width, kind)
                # copies that come together travel as one
                whole, group, copies = np.unique(filled.view(f"V{filled.itemsize * (width + 1)}").ravel(), return_inverse=True, return_counts=True)
                ids = np.full(len(whole), np.iinfo("i8").max)
                np.minimum.at(ids, group, part.column(1).to_numpy())
                at = (_unit(whole.view(kind).reshape(-1, width + 1)) * axes[:, 0]).sum(axis=1)
                yield pa.record_batch([pa.array([x.tobytes() for x in whole], pa.binary()), pa.array(ids), pa.array(copies), pa.array(at)], names=["vector", "id", "copies", "at"])

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, most):
                part = batch.slice(start, most)
                at = part.column(3)
                cells = [part.column(1).to_numpy().tobytes(), part.column(2).to_numpy().tobytes(), b"".join(part.column(0).to_pylist())]
                yield pa.record_batch(
                    [pa.array([tile]), pa.array([at[0].as_py()]), pa.array([at[-1].as_py()]), *(pa.array([c], pa.binary()) for c in cells)],
                    names=["tile", "low", "high", "ids", "copies", "vectors"],
                )
                tile += 1

    # Equal vectors are at the same place, so the ranges that sort them also bring them together.
    ranges = usable.select("vector", "vec_id").mapInArrow(along, "vector binary, id long, copies long, at double").repartitionByRange("at")
    distinct = ranges.groupBy("at", "vector").agg(F.min("id").alias("id"), F.sum("copies").alias("copies")).select("vector", "id", "copies", "at")
    stored = keep(distinct.sortWithinPartitions("at").mapInArrow(tiles, "tile long, low double, high double, ids binary, copies binary, vectors binary"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                cells = [batch.column(c)[row].as_buffer() for c in range(2, 8)]
                ids_a, copies_a, ids_b, copies_b = (np.frombuffer(cells[c], "<i8") for c in (0, 1, 3, 4))
                x, y = (np.frombuffer(cells[c], kind).reshape(-1, width + 1) for c in (2, 5))
                same = batch.column(0)[row] == batch.column(1)[row]
                # nodes in order of their ids, so that the smallest node of a component has its smallest id
                ids, node = np.unique(np.concatenate([ids_a, ids_b]), return_inverse=True)
                links, roots = np.zeros(len(ids)), np.arange(len(ids))
                for i, j in linked(_unit(x), _unit(y), axes, cosine, same):
                    alike = x[i, width] == y[j, width]
                    i, j = i[alike], j[alike]
                    u, v = node[i], node[len(ids_a) + j]
                    links += np.bincount(u, copies_b[j], len(ids)) + np.bincount(v, copies_a[i], len(ids))
                    roots = _roots(np.concatenate([u, np.arange(len(ids))]), np.concatenate([v, roots]), len(ids))
                hit = links > 0
                yield pa.record_batch([pa.array(c[hit]) for c in (ids, links.astype(np.int64), ids[roots])], names=["id", "links", "root"])

    a, b = (stored.select(*(F.col(c).alias(f"{side}_{c}") for c in stored.columns)) for side in "ab")
    near = (F.col("a_tile") <= F.col("b_tile")) & (F.col("b_low") <= F.col("a_high") + reach) & (F.col("a_low") <= F.col("b_high") + reach)
    # this kind of join reads the tiles again for each part of the table, where others would write a copy per pair
    pairs = a.join(b.hint("shuffle_replicate_nl"), near).select("a_tile", "b_tile", *(f"{side}_{c}" for side in "ab" for c in ("ids", "copies", "vectors")))
    found = keep(pairs.mapInArrow(compare, "id long, links long, root long"))
    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), keep)
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))

    # Rows find their group by two hashes of the vector, 128 bits together, which are far shorter than the vector.
    key = ["hash", "other_hash"]
    members = usable.select("vec_id", F.xxhash64("vector").alias(key[0]), F.xxhash64(F.lit(1), "vector").alias(key[1]))
    known = (
        members.groupBy(*key).agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
        .join(counts, "id", "left")
        .join(roots.withColumnRenamed("node", "id"), "id", "left")
        .select(*key, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "id").alias("component_id"))
    )
    alone = rows.where(~sound).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    result = members.join(known, key).select("vec_id", "n_links", "component_id").unionByName(alone)
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links of all stored vectors, whatever their labels."""
    return link_vectors(table(spark, folder, "embeddings"))
