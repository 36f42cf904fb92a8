"""Near-duplicate embeddings through an inverted multi-index.

Each half of a vector has its own codebook, and pairs of codes form a grid of cells.  A vector visits
the cells in order of the least distance that a point in them can have from it and stops where that
exceeds the radius of the wanted similarity.  No link lies further out, so the recall is one.  Visited
cells are then compared exactly, in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import components
from starmart.llm.tables import least_rows, stored

_TILE = 1024


def _unit(raw: np.ndarray) -> np.ndarray:
    values = raw.astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def codebook(points: np.ndarray, codes: int, rounds: int = 12) -> np.ndarray:
    """Centres of ``points`` by Lloyd's method, from evenly spaced points in the order of their first axis."""
    centres = points[np.argsort(points[:, 0])][np.linspace(0, len(points) - 1, min(codes, len(points))).astype(int)]
    for _ in range(rounds):
        nearest = _squares(points, centres).argmin(axis=1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return np.unique(centres, axis=0)


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points**2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres**2).sum(axis=1)


def code_bounds(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's own code, and its least squared distance from the region of every code."""
    squares = _squares(points, centres)
    own = squares.argmin(axis=1)
    gaps = np.sqrt(np.maximum(_squares(centres, centres), 0))[own]
    beyond = np.maximum(squares - squares.min(axis=1, keepdims=True), 0)
    return own, np.where(gaps > 0, beyond / (2 * np.where(gaps > 0, gaps, 1)), 0) ** 2


def visited_cells(near: np.ndarray, far: np.ndarray, radius2: float) -> tuple[np.ndarray, np.ndarray]:
    """Cells within the radius of each point, as point and cell numbers.

    Both halves' codes are taken in order of their bounds; for each code of the first half, the second
    half's sequence is followed as far as the sum of both bounds allows.
    """
    order = np.argsort(far, axis=1)
    sorted_far = np.take_along_axis(far, order, axis=1)
    points, cells = [], []
    for code in range(near.shape[1]):
        point, place = np.nonzero(sorted_far <= radius2 - near[:, code : code + 1])
        points.append(point)
        cells.append(code * far.shape[1] + order[point, place])
    return np.concatenate(points), np.concatenate(cells)


def linked_in_tile(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id that each row and column id reaches through the tile's links."""
    while True:
        new_rows = np.minimum(rows, np.where(linked, columns, np.iinfo(np.int64).max).min(axis=1))
        new_columns = np.minimum(columns, np.where(linked, new_rows[:, None], np.iinfo(np.int64).max).min(axis=0))
        if (new_rows == rows).all() and (new_columns == columns).all():
            return rows, columns
        rows, columns = new_rows, new_columns


def near_vectors(vectors: DataFrame, least: float = 0.98, codes: int = 16, sample: int = 20_000) -> DataFrame:
    """Links between vectors of equal label with a cosine of at least ``least``.

    ``vectors`` has vec_id, embedding and label.  Returns vec_id, n_links (other vectors linked directly)
    and component_id (smallest vec_id reachable by links) for every vec_id.  NULL labels, and vectors that
    are NULL, empty, zero or not finite throughout, have no links; neither have vectors of unequal length.
    Rows that share a vec_id count as one vector, the first by label and value; a NULL vec_id is kept
    without links.  Only the codebooks come from a sample, of at most ``sample`` vectors.
    """
    kind = np.float64 if dict(vectors.dtypes)["embedding"] == "array<double>" else np.float32
    radius2 = 2 - 2 * least + 1e-9

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = []
            for value in batch.column("embedding"):
                row = np.array(value.as_py() or [0.0], np.float64)  # a NULL component becomes NaN
                raw.append(row.astype(kind).tobytes() if np.isfinite(row).all() and row.any() else None)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(raw, pa.binary())], ["vec_id", "label", "raw"])

    label_type = dict(vectors.dtypes)["label"]
    packed = (
        vectors.select(F.col("vec_id").cast("long"), "embedding", "label")
        .mapInArrow(pack, f"vec_id long, label {label_type}, raw binary")
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", "raw")).alias("v"))
        .select("vec_id", "v.*")
    )
    packed = stored(packed, "vectors")
    valid = packed.where("label IS NOT NULL AND raw IS NOT NULL AND vec_id IS NOT NULL")
    # Equal vectors are compared once and counted as many times as there are.
    unique = valid.groupBy("label", "raw").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))

    drawn = least_rows(valid.select(F.xxhash64("vec_id").alias("pick"), "raw"), "pick", sample)
    by_length: dict[int, list[bytes]] = {}
    for row in drawn:
        by_length.setdefault(len(row.raw), []).append(bytes(row.raw))
    books = {}
    for size, raw in by_length.items():
        if size == np.dtype(kind).itemsize:
            continue  # one component has no halves
        points = _unit(np.frombuffer(b"".join(raw), kind).reshape(len(raw), -1))
        half = (points.shape[1] + 1) // 2
        books[size] = codebook(points[:, :half], codes), codebook(points[:, half:], codes)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(v.as_buffer()) for v in batch.column("raw")], np.int64)
            for size in np.unique(lengths):
                rows = np.flatnonzero(lengths == size)
                part = batch.take(pa.array(rows))
                points = _unit(np.frombuffer(b"".join(part.column("raw").to_pylist()), kind).reshape(len(rows), -1))
                if size in books:
                    half = (points.shape[1] + 1) // 2
                    (own_a, near), (own_b, far) = (
                        code_bounds(points[:, s], book) for s, book in zip((slice(half), slice(half, None)), books[size])
                    )
                    own = own_a * far.shape[1] + own_b
                    point, cell = visited_cells(near, far, radius2)
                else:  # a length without codebooks: one cell
                    own, point, cell = np.zeros(len(rows), np.int64), np.arange(len(rows)), np.zeros(len(rows), np.int64)
                # Of two cells that see each other, the one with the smaller number visits.
                point, cell = (x[(cell > own[point])] for x in (point, cell))
                cells = pa.array(np.concatenate([own, cell]), pa.int64())
                home = pa.array(np.arange(len(cells)) < len(rows))
                out = part.take(pa.array(np.concatenate([np.arange(len(rows)), point])))
                yield pa.RecordBatch.from_arrays(
                    [out.column(c) for c in ("label", "id", "copies", "raw")] + [pa.array(np.full(len(cells), size)), cells, home],
                    ["label", "id", "copies", "raw", "size", "cell", "home"],
                )

    cell = ["label", "size", "cell"]
    placed = stored(
        unique.mapInArrow(place, f"label {label_type}, id long, copies long, raw binary, size long, cell long, home boolean"), "cells"
    )
    # A cell with many vectors is split on both sides, into tiles of about _TILE x _TILE.
    counts = placed.groupBy(*cell).agg(
        F.ceil(F.count_if("home") / _TILE).cast("int").alias("columns"), F.ceil(F.count("*") / _TILE).cast("int").alias("rows")
    )
    part = lambda n, salt: F.pmod(F.xxhash64(F.lit(salt), "id"), F.col(n)).cast("int")
    spread = placed.join(counts.where("columns > 0"), cell)
    as_row = spread.withColumn("i", part("rows", 1)).withColumn("j", F.explode(F.sequence(F.lit(0), F.col("columns") - 1))).withColumn("is_row", F.lit(True))
    as_column = spread.where("home").withColumn("j", part("columns", 2)).withColumn("i", F.explode(F.sequence(F.lit(0), F.col("rows") - 1))).withColumn("is_row", F.lit(False))
    tiles = as_row.unionByName(as_column).select(*cell, "i", "j", "is_row", "home", "id", "copies", "raw")

    def compare(table: pa.Table) -> pa.Table:
        is_row = table.column("is_row").to_numpy()
        ids, copies, home = (table.column(c).to_numpy() for c in ("id", "copies", "home"))
        raw = table.column("raw").to_pylist()
        none = pa.table({"id": pa.array([], pa.int64()), "n": pa.array([], pa.int64()), "other": pa.array([], pa.int64())})
        if is_row.all() or not is_row.any():
            return none
        points = _unit(np.frombuffer(b"".join(raw), kind).reshape(len(raw), -1))
        r, c = np.flatnonzero(is_row), np.flatnonzero(~is_row)
        linked = points[r] @ points[c].T >= least
        linked &= ~home[r][:, None] | (ids[r][:, None] < ids[c])  # inside a cell each pair counts once
        r, c, linked = r[linked.any(axis=1)], c[linked.any(axis=0)], linked[linked.any(axis=1)][:, linked.any(axis=0)]
        if not len(r):
            return none
        low_r, low_c = linked_in_tile(linked, ids[r], ids[c])
        return pa.table(
            {"id": np.concatenate([ids[r], ids[c]]), "n": np.concatenate([linked @ copies[c], copies[r] @ linked]), "other": np.concatenate([low_r, low_c])}
        )

    found = stored(tiles.groupBy(*cell, "i", "j").applyInArrow(compare, "id long, n long, other long"), "vector-links")
    sums = found.groupBy("id").agg(F.sum("n").alias("n"))
    classes = components(found.select(F.col("id").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "id")
    by_value = unique.join(sums, "id", "left").join(classes, "id", "left").select(
        "label", "raw", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    return packed.join(by_value, ["label", "raw"], "left").select(
        "vec_id",
        F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id"),
    )
