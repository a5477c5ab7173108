"""Near-duplicate embeddings by tiled comparison in the order of principal components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import link_components, spanning_roots, written

#: Vectors of a tile.
TILE = 8192
#: Rows of a tile that are compared with the other tile at once.
STRIP = 512
#: Leading dimensions after which a pair's bound is looked at.
STAGES = (16, 32)
#: What rounding in single precision may take from a bound.
SLACK = 1e-4


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def components(vectors: DataFrame, size: int) -> np.ndarray:
    """The principal directions of unit vectors as columns, the widest spread first.

    Tasks add up their products; ``size`` x ``size`` sums reach the driver.
    """

    def products(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in source:
            rows = _matrix(batch.column(0)).astype(float)
            if len(rows):
                rows /= np.linalg.norm(rows, axis=1, keepdims=True)
                total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"place": np.arange(size * size), "value": total.ravel()})

    sums = vectors.select("vector").mapInArrow(products, "place long, value double").groupBy("place").agg(F.sum("value"))
    total = np.zeros(size * size)
    for place, value in sums.collect():
        total[place] = value
    return np.linalg.eigh(total.reshape(size, size))[1][:, ::-1]


def close_pairs(
    left: np.ndarray, right: np.ndarray, turned: tuple[np.ndarray, np.ndarray], threshold: float, same: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of unit vectors whose cosine is at least ``threshold``, strip by strip.

    ``turned`` holds both sides along the principal directions. The product of the leading
    dimensions plus that of the remaining lengths bounds the cosine; only pairs whose bound
    reaches the threshold are carried to more dimensions and then multiplied in full.
    """
    bounded = []
    for side in turned:
        rest = [np.linalg.norm(side[:, stage:], axis=1, keepdims=True) for stage in STAGES]
        bounded.append([np.hstack([side[:, :stage], x]).astype(np.float32) for stage, x in zip(STAGES, rest, strict=True)])
    for start in range(0, len(left), STRIP):
        first = start if same else 0
        bound = bounded[0][0][start : start + STRIP] @ bounded[1][0][first:].T
        rows, columns = np.nonzero(bound >= threshold - SLACK)
        rows, columns = rows + start, columns + first
        if same:
            rows, columns = rows[rows < columns], columns[rows < columns]
        for part in range(0, len(rows), 1 << 17):
            a, b = rows[part : part + (1 << 17)], columns[part : part + (1 << 17)]
            for stage in range(1, len(STAGES)):
                near = np.einsum("ij,ij->i", bounded[0][stage][a], bounded[1][stage][b]) >= threshold - SLACK
                a, b = a[near], b[near]
            near = np.einsum("ij,ij->i", left[a], right[b]) >= threshold
            yield a[near], b[near]


def near_duplicates(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", threshold: float = 0.95
) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold``, in double precision.

    Returns (id, n_links, component) per row: the number of other rows linked directly, and the
    smallest id reachable over links, the row's own included. A vector that is null, zero, of
    another length than most, or holds a null or non-finite component links with nothing. Rows
    without an id take no part and have no component.

    Equal vectors are compared once and counted by their number. The others are sorted along the
    widest direction and cut into tiles; each pair of tiles that is near enough there is compared in
    one task, which returns link counts and a spanning forest, not pairs. The work grows with the
    square of the number of different vectors, as exact comparison does where no direction
    separates them.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    sizes = rows.where("size(vector) > 0").groupBy(F.size("vector").alias("size")).count()
    size = sizes.orderBy(F.desc("count"), "size").first()
    single = rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    if size is None:
        return single
    size = size["size"]
    limit = F.lit(float("inf"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    valid = F.coalesce((F.size("vector") == size) & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    valid &= F.col("id").isNotNull()
    usable = rows.where(valid)
    different = written(usable.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    directions = components(different, size)

    def leading(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            matrix = _matrix(batch.column(0)).astype(float)
            if len(matrix):
                lead = matrix @ directions[:, 0] / np.linalg.norm(matrix, axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lead)], names=[*batch.schema.names, "lead"])

    kind = dict(rows.dtypes)["vector"]
    led = written(different.mapInArrow(leading, f"vector {kind}, id long, copies long, lead double"), "leading")
    tiles = -(-led.count() // TILE)
    limits = led.approxQuantile("lead", [i / tiles for i in range(1, tiles)], 0.1 / tiles) if tiles > 1 else []
    below = F.array(*[F.lit(x) for x in sorted(set(limits))]).cast("array<double>")
    tiled = led.withColumn("tile", F.size(F.filter(below, lambda x: x < F.col("lead"))))
    spans = {x["tile"]: (x["a"], x["b"]) for x in tiled.groupBy("tile").agg(F.min("lead").alias("a"), F.max("lead").alias("b")).collect()}
    reach = (2 - 2 * threshold) ** 0.5 + SLACK  # unit vectors this far apart have the threshold's cosine
    pairs = [(i, j) for i in spans for j in spans if i <= j and spans[j][0] - spans[i][1] <= reach]
    partners = {i: [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in pairs if i in (a, b)] for i in spans}
    cells = F.lit(None).cast("array<struct<a:int,b:int>>")
    for tile, found in partners.items():
        cells = F.when(F.col("tile") == tile, F.array(*found)).otherwise(cells)

    def compare(cell: tuple, table: pa.Table) -> pa.Table:
        a, b = (x.as_py() for x in cell)
        table = table.combine_chunks()
        matrix = np.concatenate([_matrix(x) for x in table["vector"].chunks]).astype(float)
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        turned = matrix @ directions
        ids, copies, tile = (table[x].to_numpy() for x in ("id", "copies", "tile"))
        at_a, at_b = np.flatnonzero(tile == a), np.flatnonzero(tile == b)
        links, roots = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for left, right in close_pairs(matrix[at_a], matrix[at_b], (turned[at_a], turned[at_b]), threshold, a == b):
            left, right = at_a[left], at_b[right]
            links += np.bincount(left, weights=copies[right], minlength=len(ids)).astype(np.int64)
            links += np.bincount(right, weights=copies[left], minlength=len(ids)).astype(np.int64)
            order = np.flatnonzero(roots != np.arange(len(ids)))
            roots = spanning_roots(np.append(left, order), np.append(right, roots[order]), len(ids))
        linked = np.flatnonzero(links)
        return pa.table({"id": ids[linked], "root": ids[roots[linked]], "links": links[linked]})

    compared = tiled.withColumn("cell", F.explode(cells)).groupBy("cell.a", "cell.b")
    found = written(compared.applyInArrow(compare, "id long, root long, links long"), "compared")
    named = link_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = (
        different.join(counts, "id", "left")
        .join(named.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component"),
        )
    )
    return usable.join(groups, "vector").select("id", "n_links", "component").union(
        rows.where(~valid).select("id", F.lit(0).cast("long"), "id")
    )
