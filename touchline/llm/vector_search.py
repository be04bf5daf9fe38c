"""Exact search for the vectors with the highest inner products.

Vectors get one more component that makes all their lengths equal. The nearest
neighbours of a query, which has 0 there, are then exactly the vectors with
the highest inner products, and distances obey the triangle inequality.

The index keys every vector by its nearest pivot and the distance to it, sorts
by that key, and packs neighbours into rings (annuli) of bounded size. A query
at distance d from a pivot is at least |d - r| away from a vector at distance
r, so it visits rings in order of that bound and stops once the bound is worse
than the k-th result so far.

Queries and rings meet in a grid: a cell holds a bounded share of the rings and
a bounded share of the queries, whatever the size of either.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import read_texts, stored

PIVOT_SAMPLE = 4096     # vectors that pivots are chosen from
PIVOTS = 32
RING = 256              # vectors per ring at most
CELL_VECTORS = 16_384   # vectors and queries that meet in one task
CELL_QUERIES = 2048


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor has null or non-finite components."""
    return vector.isNotNull() & ~F.exists(
        vector, lambda x: F.coalesce(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(True)))


def _matrix(column, width: int) -> np.ndarray:
    """Lists of integers as rows of ``width`` numbers; short ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    found = np.zeros((len(column), width), np.int64)
    found[np.repeat(np.arange(len(column)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = \
        column.flatten().to_numpy()
    return found


def _products(a: np.ndarray, b: np.ndarray, unused: np.ndarray) -> np.ndarray:
    """Exact integer inner products; by floating point where that is exact.
    Those marked ``unused`` may be anything."""
    x, y = a.astype(np.float64), b.astype(np.float64)
    most = np.abs(x).max(initial=0) * np.abs(y).max(initial=0) * a.shape[1]
    if most < 2 ** 53:
        return (x @ y.T).astype(np.int64)
    if most < 2 ** 62:
        return a @ b.T
    found = np.where(unused, 0, a.astype(object) @ b.astype(object).T)
    if np.abs(found).max(initial=0) >= 2 ** 63:
        raise OverflowError("an inner product doesn't fit into 64 bits")
    return found.astype(np.int64)


def _distances(vectors: np.ndarray, pivots: np.ndarray, length2: float, query: bool) -> np.ndarray:
    """To each pivot, with the component that evens out lengths."""
    v = vectors.astype(np.float64)
    own = (v * v).sum(1)
    extra = np.zeros(len(v)) if query else np.sqrt(np.maximum(length2 - own, 0))
    square = (own + extra ** 2)[:, None] + (pivots ** 2).sum(1) - 2 * (v @ pivots[:, :-1].T) - 2 * extra[:, None] * pivots[:, -1]
    return np.sqrt(np.maximum(square, 0))


def choose_pivots(sample: np.ndarray, length2: float) -> np.ndarray:
    """Vectors of the sample that lie far from each other."""
    extra = np.sqrt(np.maximum(length2 - (sample.astype(np.float64) ** 2).sum(1), 0))
    points = np.column_stack([sample.astype(np.float64), extra])
    chosen = [0]
    nearest = ((points - points[0]) ** 2).sum(1)
    while len(chosen) < min(PIVOTS, len(points)) and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, ((points - points[chosen[-1]]) ** 2).sum(1))
    return points[chosen]


def best_in_cell(queries: pa.Table, rings: pa.Table, pivots: np.ndarray, length2: float, k: int):
    """(query, vector, score) of each query's best ``k`` vectors in a cell."""
    width = pivots.shape[1] - 1
    names, asked = queries["query_id"].to_numpy(), _matrix(queries["vector"], width)
    pivot, low, high = (rings[c].to_numpy() for c in ("pivot", "low", "high"))
    members = [(np.frombuffer(i, "<i8"), np.frombuffer(v, "<i8").reshape(-1, width))
               for i, v in zip(rings["ids"].to_pylist(), rings["vectors"].to_pylist())]
    reach = _distances(asked, pivots, length2, query=True)[:, pivot]
    bound = np.maximum(np.maximum(low - reach, reach - high), 0)
    own = (asked.astype(np.float64) ** 2).sum(1)
    # distance^2 = |query|^2 + length^2 - 2 * score; some slack for rounding
    ceiling = (own[:, None] + length2 - bound ** 2) / 2
    ceiling += 1e-6 * (own[:, None] + length2) + 1

    order = np.argsort(-ceiling, axis=1, kind="stable")
    worst = np.full(len(asked), -np.inf)
    open_rows = np.arange(len(asked))
    ids, scores = np.full((len(asked), k), np.iinfo(np.int64).max), np.full((len(asked), k), np.iinfo(np.int64).min)
    for step in range(len(members)):
        ring = order[open_rows, step]
        going = ceiling[open_rows, ring] >= worst[open_rows]
        open_rows, ring = open_rows[going], ring[going]
        if not len(open_rows):
            break
        for one in np.unique(ring):
            rows = open_rows[ring == one]
            near, vectors = members[one]
            own_row = near == names[rows, None]
            found = _products(asked[rows], vectors, own_row)
            both = np.concatenate([scores[rows], np.where(own_row, np.iinfo(np.int64).min, found)], 1)
            labels = np.concatenate([ids[rows], np.where(own_row, np.iinfo(np.int64).max, near)], 1)
            best = np.lexsort((labels, ~both))[:, :k]
            scores[rows], ids[rows] = np.take_along_axis(both, best, 1), np.take_along_axis(labels, best, 1)
            worst[rows] = np.where(ids[rows, -1] == np.iinfo(np.int64).max, -np.inf, scores[rows, -1])
    some = ids != np.iinfo(np.int64).max
    return np.repeat(names, some.sum(1)), ids[some], scores[some]


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both tables have ``vec_id`` and ``vector`` (array of bigint). Returns
    query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id,
    and a vector with the query's own id is left out. Null vectors and null
    ids take no part, missing components count as 0, and of rows that repeat
    an id each counts. Scores are exact; one that doesn't fit into 64 bits is an
    error. Empty tables give no rows. Pivots come from a sample of
    at most ``PIVOT_SAMPLE`` vectors; they decide the speed, not the result.
    """
    whole = F.transform("vector", lambda x: F.coalesce(x, F.lit(0)))
    vectors, queries = (t.filter("vec_id is not null and vector is not null").select("vec_id", whole.alias("vector"))
                        for t in (vectors, queries))
    vectors, queries = stored(vectors), stored(queries)
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    about = vectors.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width"), F.max(square).alias("length2")).first()
    asked = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    width, length2 = max(about["width"] or 0, asked[1] or 0), about["length2"] or 0.0
    sample = vectors.select("vector").limit(PIVOT_SAMPLE).toArrow()["vector"]
    pivots = choose_pivots(_matrix(sample, width), length2) if len(sample) else np.zeros((1, width + 1))
    bands, slices = about["n"] // CELL_VECTORS + 1, asked[0] // CELL_QUERIES + 1

    def key(batches):
        for batch in batches:
            far = _distances(_matrix(batch["vector"], width), pivots, length2, query=False)
            nearest = far.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], pa.array(nearest), pa.array(far[np.arange(len(far)), nearest])],
                ["vec_id", "vector", "pivot", "distance"])

    def pack(batches):
        for batch in batches:
            pivot, distance = batch["pivot"].to_numpy(), batch["distance"].to_numpy()
            ids, rows = batch["vec_id"].to_numpy(), _matrix(batch["vector"], width)
            first = 0
            while first < len(ids):
                last = first + int(np.argmax(np.append(pivot[first:first + RING] != pivot[first], True)))
                yield pa.RecordBatch.from_pylist([{
                    "pivot": int(pivot[first]), "low": float(distance[first]), "high": float(distance[last - 1]),
                    "ids": ids[first:last].astype("<i8").tobytes(), "vectors": rows[first:last].astype("<i8").tobytes()}])
                first = last

    keyed = vectors.mapInArrow(key, "vec_id bigint, vector array<bigint>, pivot bigint, distance double")
    order = ["pivot", "distance", "vec_id"]
    rings = keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        pack, "pivot bigint, low double, high double, ids binary, vectors binary")

    every = F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))
    rings = rings.withColumn("band", F.pmod(F.xxhash64("ids"), F.lit(bands))).withColumn("slice", every)
    every = F.explode(F.sequence(F.lit(0), F.lit(bands - 1)))
    spread = queries.select(F.col("vec_id").alias("query_id"), "vector",
                            F.pmod(F.xxhash64("vec_id"), F.lit(slices)).alias("slice")).withColumn("band", every)

    def meet(asked: pa.Table, near: pa.Table) -> pa.Table:
        if not len(asked) or not len(near):
            found = [np.zeros(0, np.int64)] * 3
        else:
            found = best_in_cell(asked, near, pivots, length2, k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, found))))

    names = ["band", "slice"]
    rings, spread = (t.withColumns({n: F.col(n).cast("bigint") for n in names}) for t in (rings, spread))
    partial = spread.groupBy(*names).cogroup(rings.groupBy(*names)).applyInArrow(
        meet, "query_id bigint, vec_id bigint, score bigint")
    ranked = partial.selectExpr(
        "*", "row_number() over (partition by query_id order by score desc, vec_id) as rank").filter(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the highest inner
    product, on components rounded down to 64ths."""
    rows = read_texts(spark, folder, "embeddings").filter(usable(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    rows = rows.select("vec_id", whole.alias("vector"))
    return exact_top_k(rows, rows.filter("vec_id % 20 = 0"), k=20)
