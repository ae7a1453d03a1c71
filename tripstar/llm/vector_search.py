"""Exact top-k search by inner product with a ball tree in each shard.

A ball tree encloses vectors in nested balls. No vector in a ball has a larger
inner product with a query than the query's product with the centre plus its
length times the radius. Balls are therefore visited in descending order of
that bound, and the search ends when it falls below the k-th best score so far.

Candidates are dealt into cells by their position in space. A query first
searches one shard, in the cell that lies farthest in its direction. Its k-th
score there is a floor: only shards whose ball can hold a higher score get the
query, and their searches start from that floor. A cell with more vectors than a
shard holds, such as that of a very common vector, is cut into several shards.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstar.llm.batches import share_package
from tripstar.session import shared_dir

LEAF = 128
# Shards have SPREAD * sqrt(n) vectors, so that both their number and their
# size grow slowly, and at most MOST of them, which fit in a task's memory.
SPREAD = 16
MOST = 500_000
SMALLEST = -(1 << 63)
# Cells are laid out by about SAMPLE vectors for each, and are at most CELLS, so
# that their centres fit in every task.
CELLS, SAMPLE = 1024, 16


def _far_line(rows: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """From the row farthest from the centre to the one farthest from that."""
    far = rows[((rows - centre) ** 2).sum(axis=1).argmax()]
    return rows[((rows - far) ** 2).sum(axis=1).argmax()] - far


class Cells:
    """Parts of space, laid out by halving a sample of vectors again and again.

    Cell 0 takes the vectors of every length that the sample lacks. Its centre is
    the origin.
    """

    def __init__(self, sample: list[np.ndarray], cells: int) -> None:
        self.centres: list[np.ndarray | None] = [None]
        self.trees: dict[int, tuple] = {}
        self.of_size: dict[int, np.ndarray] = {}
        for size in sorted({len(v) for v in sample} - {0}):
            rows = np.array([v for v in sample if len(v) == size], np.float64)
            first = len(self.centres)
            self.trees[size] = self._split(rows, max(1, cells * len(rows) // len(sample)))
            self.of_size[size] = np.arange(first, len(self.centres))

    def _split(self, rows: np.ndarray, cells: int) -> tuple:
        centre = rows.mean(axis=0)
        line = _far_line(rows, centre)
        if cells == 1 or not line.any():
            self.centres.append(centre)
            return (len(self.centres) - 1,)
        along = rows @ line
        border = np.median(along)
        if not (along < border).any():
            border = along[along > border].min(initial=along.max())
        low = along < border
        if low.all() or not low.any():
            self.centres.append(centre)
            return (len(self.centres) - 1,)
        return line, border, self._split(rows[low], cells // 2), self._split(rows[~low], cells - cells // 2)

    def place(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cell of each of some vectors of one length, and how far from its centre each lies."""
        cell = np.zeros(len(rows), np.int64)

        def descend(node: tuple, at: np.ndarray) -> None:
            if len(node) == 1 or not len(at):
                cell[at] = node[0] if len(node) == 1 else 0
                return
            low = rows[at] @ node[0] < node[1]
            descend(node[2], at[low])
            descend(node[3], at[~low])

        if rows.shape[1] not in self.trees:
            return cell, np.sqrt((rows ** 2).sum(axis=1))
        descend(self.trees[rows.shape[1]], np.arange(len(rows)))
        far = np.empty(len(rows))
        for c in np.unique(cell):
            far[cell == c] = np.sqrt(((rows[cell == c] - self.centres[c]) ** 2).sum(axis=1))
        return cell, far

    def bounds(self, point: np.ndarray, radii: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cells with vectors of a query's length, its products with their centres, and the most that any vector can reach."""
        length = float(np.linalg.norm(point))
        if len(point) not in self.of_size:
            return np.zeros(1, np.int64), np.zeros(1), length * radii[:1] * (1 + 1e-9)
        cells = self.of_size[len(point)]
        centres = np.array([self.centres[c] for c in cells])
        products = centres @ point
        # Rounding must never hide a row whose score equals the floor.
        spare = 1e-9 * length * (np.linalg.norm(centres, axis=1) + radii[cells])
        return cells, products, products + length * radii[cells] + spare


class BallTree:
    """Ball tree over integer vectors of one length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.nodes: list[tuple[int, int, int, int]] = []  # first row, end row, left child, right child
        centres, radii = [], []
        order = np.arange(len(ids))
        floats = vectors.astype(np.float64)

        def build(first: int, end: int) -> int:
            rows = floats[order[first:end]]
            centre = rows.mean(axis=0)
            node = len(self.nodes)
            self.nodes.append((first, end, -1, -1))
            centres.append(centre)
            radii.append(float(np.sqrt(((rows - centre) ** 2).sum(axis=1).max(initial=0.0))))
            if end - first > LEAF and radii[node] > 0:
                middle = (end - first) // 2
                order[first:end] = order[first:end][np.argpartition(rows @ _far_line(rows, centre), middle)]
                self.nodes[node] = (first, end, build(first, first + middle), build(first + middle, end))
            return node

        build(0, len(ids))
        self.ids, self.vectors = ids[order], vectors[order]
        self.centres, self.radii = np.array(centres), np.array(radii)
        self.largest = float(np.abs(floats).max(initial=0.0))
        self.floats = floats[order]

    def search(self, query_id: int, query: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows with at least the score ``floor``.

        Rows with the query's id are left out; equal scores go to the smaller id.
        """
        point = query.astype(np.float64)
        length = float(np.linalg.norm(point))
        bounds = self.centres @ point + length * self.radii
        # Rounding must never hide a row whose score equals the floor.
        bounds += 1e-9 * (np.abs(bounds) + length * self.largest * max(1, len(point)))
        # Sums of whole numbers are exact in doubles up to 2**53.
        exact = float(np.abs(point).max(initial=0.0)) * self.largest * len(point) < 2 ** 53
        best_ids, best, queue = np.empty(0, np.int64), np.empty(0, np.int64), [(-bounds[0], 0)]
        while queue:
            bound, node = heapq.heappop(queue)
            if -bound < floor:
                break
            first, end, left, right = self.nodes[node]
            if left >= 0:
                heapq.heappush(queue, (-bounds[left], left))
                heapq.heappush(queue, (-bounds[right], right))
                continue
            scores = ((self.floats[first:end] @ point).astype(np.int64) if exact
                      else self.vectors[first:end] @ query)
            ids = self.ids[first:end]
            good = (scores >= floor) & (ids != query_id)
            if good.any():
                best_ids, best = np.concatenate([best_ids, ids[good]]), np.concatenate([best, scores[good]])
                order = np.lexsort((best_ids, -best))[:k]
                best_ids, best = best_ids[order], best[order]
                if len(best) == k:
                    floor = max(floor, int(best[-1]))
        return best_ids, best


def _search(rows: DataFrame, k: int) -> DataFrame:
    """Search each shard for its queries.

    ``rows`` has ``shard``, ``floor`` (NULL for candidates), ``id`` and ``vector``.
    A shard's candidates arrive first, then its queries one after the other, so
    a task holds one shard and not its queries.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, tree, ids, vectors = None, None, [], []
        for batch in batches:
            out = []
            flat, size = batch.column(3).flatten().to_numpy(), None
            offsets = np.r_[0, np.cumsum(batch.column(3).value_lengths().to_numpy())]
            for i, (at, floor, vec_id) in enumerate(zip(*(batch.column(c).to_pylist() for c in range(3)), strict=True)):
                vector = flat[offsets[i]:offsets[i + 1]]
                if at != shard:
                    shard, tree, ids, vectors = at, None, [], []
                if floor is None:
                    ids.append(vec_id)
                    vectors.append(vector.copy())
                    continue
                if tree is None and ids:
                    size = len(vectors[0])
                    tree = BallTree(np.array(ids, np.int64), np.array(vectors, np.int64).reshape(len(ids), size))
                    ids, vectors = [], []
                if tree is not None:
                    found, scores = tree.search(vec_id, vector, k, floor)
                    out.append((vec_id, found, scores))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([o[0] for o in out], [len(o[1]) for o in out]).astype(np.int64)),
                     pa.array(np.concatenate([o[1] for o in out])), pa.array(np.concatenate([o[2] for o in out]))],
                    ["query_id", "vec_id", "score"])

    return (rows.select("shard", "floor", "id", "vector").repartition("shard")
            .sortWithinPartitions(F.col("shard"), F.col("floor").asc_nulls_first())
            .mapInArrow(run, "query_id bigint, vec_id bigint, score bigint"))


def whole_vectors(vectors: DataFrame, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` with each component x as floor(``scale`` * x).

    Rows without a vector, or with a component that is NULL or not finite, are left out.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < F.lit(math.inf)))
    return (vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
            .select(F.col(id_col).cast("bigint").alias("id"),
                    F.transform(vector_col, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("bigint")).alias("vector")))


def _vectors(column: pa.Array) -> list[np.ndarray]:
    flat = column.flatten().to_numpy()
    ends = np.cumsum(column.value_lengths().to_numpy())
    return np.split(flat, ends[:-1]) if len(ends) else []


def _placed(rows: DataFrame, cells: Cells) -> DataFrame:
    """``id``, ``vector``, its ``cell`` and how ``far`` it lies from the cell's centre."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _vectors(batch.column(1))
            sizes = np.array([len(v) for v in vectors], np.int64)
            cell, far = np.zeros(len(sizes), np.int64), np.zeros(len(sizes))
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                cell[at], far[at] = cells.place(np.array([vectors[i] for i in at], np.float64).reshape(len(at), size))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(far)], ["id", "vector", "cell", "far"])

    return rows.select("id", "vector").mapInArrow(run, "id bigint, vector array<bigint>, cell bigint, far double")


def _visits(queries: DataFrame, cells: Cells, radii: np.ndarray, cuts: np.ndarray, home: bool) -> DataFrame:
    """A row for each shard that a query has to search.

    ``queries`` has ``id``, ``vector`` and ``floor``. At ``home`` is one shard of the
    cell that lies farthest in the query's direction; the others are those
    whose ball reaches the floor. ``cuts`` is the number of shards of each cell.
    """

    def places(query_id: int, point: np.ndarray, floor: int) -> list[dict[str, int]]:
        at, products, bounds = cells.bounds(point.astype(np.float64), radii)
        full = cuts[at] > 0
        at, products, bounds = at[full], products[full], bounds[full]
        if not len(at):
            return []
        nearest = int(at[products.argmax()])
        first = (nearest, query_id % int(cuts[nearest]))
        shards = [first] if home else [(c, i) for c in at[bounds >= floor].tolist() for i in range(cuts[c])
                                       if (c, i) != first]
        return [{"cell": c, "cut": i} for c, i in shards]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [places(*row) for row in zip(batch.column(0).to_pylist(), _vectors(batch.column(1)),
                                                 batch.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, place)], ["id", "vector", "floor", "places"])

    place = pa.list_(pa.struct([("cell", pa.int64()), ("cut", pa.int64())]))
    return (queries.select("id", "vector", "floor")
            .mapInArrow(run, "id bigint, vector array<bigint>, floor bigint, places array<struct<cell: bigint, cut: bigint>>")
            .select("id", "vector", "floor", F.explode("places").alias("at"))
            .select(_shard(F.col("at.cell"), F.col("at.cut")), "floor", "id", "vector"))


def _shard(cell: Column, cut: Column) -> Column:
    return F.struct(F.size("vector").alias("size"), cell.alias("cell"), cut.alias("cut")).alias("shard")


def top_products(vectors: DataFrame, is_query: str, k: int = 10, scale: int = 1024, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest integer inner product for each query.

    ``is_query`` is an SQL condition on ``id``; every row it holds for is compared
    with all other rows. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; equal scores are ranked by the smaller id, and fewer rows are
    returned if there are fewer candidates.

    Only vectors of the same length are compared. Rows that repeat a query's id
    count as its own row, and the smallest of their vectors is searched for. An
    empty table gives an empty result.
    """
    shared_dir(vectors.sparkSession)
    share_package(vectors.sparkSession)
    rows = whole_vectors(vectors, scale, id_col, vector_col).checkpoint()
    total = rows.count()
    most = max(1, math.ceil(min(MOST, SPREAD * math.sqrt(total))))
    wanted = min(CELLS, math.ceil(total / most))
    draw = F.shiftrightunsigned(F.xxhash64("id"), 11) / F.lit(2.0 ** 53)
    sample = rows.where(draw * total < SAMPLE * wanted).select("vector").toArrow().column(0).combine_chunks()
    cells = Cells(_vectors(sample), wanted)
    placed = _placed(rows, cells).checkpoint()
    # One row per cell.
    radii, cuts = np.zeros(len(cells.centres)), np.zeros(len(cells.centres), np.int64)
    for cell, far, n in placed.groupBy("cell").agg(F.max("far"), F.count(F.lit(1))).collect():
        radii[cell], cuts[cell] = far, math.ceil(n / (2 * most))
    cuts_of = F.element_at(F.lit(cuts.tolist()), (F.col("cell") + 1).cast("int"))
    candidates = placed.select(_shard(F.col("cell"), F.pmod(F.xxhash64("id"), cuts_of)),
                               F.lit(None).cast("bigint").alias("floor"), "id", "vector")
    queries = rows.where(is_query).groupBy("id").agg(F.min("vector").alias("vector"))
    at_home = _visits(queries.withColumn("floor", F.lit(SMALLEST)), cells, radii, cuts, home=True)
    first = _search(candidates.union(at_home), k).checkpoint()
    floors = (first.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least"))
              .where(F.col("n") >= k).select(F.col("query_id").alias("id"), "least"))
    others = _visits(queries.join(floors, "id", "left").withColumn("floor", F.coalesce("least", F.lit(SMALLEST))),
                     cells, radii, cuts, home=False)
    rest = _search(candidates.union(others), k)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.union(rest).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
