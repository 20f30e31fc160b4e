"""Exact search for the largest inner products by pivot-table elimination.

Distances to a set of pivots place every vector once: within the space that the
pivots span, and at some distance from it. Two vectors are at least as far apart as
these places are, which is never less than what the triangle inequality gives for
any single pivot. With the two norms, that bounds their inner product from above. A
query visits candidates in the order of that bound and stops when no remaining one
can reach its k-th best score, of which a sample of all vectors gives it a first idea.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casametrics.session import materialize

#: Pivots for each component of a vector: fewer leave more candidates open, and as many would place a vector exactly.
PIVOT_SHARE = 0.75
#: So many vectors, those whose hashed ids come first, offer pivots and first scores.
SAMPLE_VECTORS = 2048
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 512
STEP = 64

_BLOCK = "block long, ids binary, vectors binary, places binary, least binary, width int"


def scaled(vector: str, factor: int = 256) -> Column:
    """Every component as floor(factor * x); null where a component is null or not finite."""
    good = f"forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    return F.expr(f"if({good}, transform({vector}, x -> cast(floor({factor} * double(x)) as long)), null)")


def _matrix(vectors: list[list[int]], width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


def choose_pivots(sample: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first pivot and an orthonormal basis of the space that all pivots span.

    Each pivot is the vector of ``sample`` farthest from those already chosen.
    """
    first, pivots = sample[0], []
    far = ((sample - first) ** 2).sum(axis=1)
    while len(pivots) < PIVOT_SHARE * sample.shape[1] and far.max() > 0:
        pivots.append(sample[far.argmax()])
        far = np.minimum(far, ((sample - pivots[-1]) ** 2).sum(axis=1))
    if not pivots:
        return first, np.zeros((len(first), 0))
    directions, sizes, _ = np.linalg.svd((np.array(pivots) - first).T, full_matrices=False)
    return first, directions[:, sizes > 1e-9 * sizes[0]]


def _places(vectors: np.ndarray, first: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Each vector's coordinates among the pivots, and last its distance from their space."""
    inside = (vectors - first) @ basis
    left = ((vectors - first) ** 2).sum(axis=1) - (inside**2).sum(axis=1)
    return np.column_stack([inside, np.sqrt(np.maximum(left, 0))])


def _blocks(rows: DataFrame, size: int, pivots: tuple[np.ndarray, np.ndarray], sample: tuple[np.ndarray, np.ndarray] | None = None, k: int = 0) -> DataFrame:
    """``rows`` (vec_id, vector) in blocks of about ``size`` with their places; repeated rows count once.

    With a ``sample`` (ids and vectors), ``least`` is each row's ``k``-th best score in it.
    """
    count, width = max(1, -(-rows.count() // size)), len(pivots[0])

    def build(table: pa.Table) -> pa.Table:
        vectors = _matrix(table.column("vector").to_pylist(), width)
        distinct = np.unique(np.column_stack([table.column("vec_id").to_numpy(), vectors.astype(np.int64)]), axis=0)
        ids, vectors = np.ascontiguousarray(distinct[:, 0]), distinct[:, 1:].astype(np.float64)
        least = np.full(len(ids), -np.inf)
        if sample is not None and len(sample[0]) > k:
            scores = np.where(ids[:, None] == sample[0], -np.inf, vectors @ sample[1].T)
            least = np.partition(scores, -k, axis=1)[:, -k]
        parts = [ids, vectors, _places(vectors, *pivots), least]
        values = [[table.column("block")[0].as_py()], *([x.tobytes()] for x in parts), [width]]
        kinds = [pa.int64(), *[pa.binary()] * 4, pa.int32()]
        return pa.Table.from_arrays([pa.array(x, t) for x, t in zip(values, kinds, strict=True)], [x.split()[0] for x in _BLOCK.split(", ")])

    block = F.pmod(F.xxhash64("vec_id"), F.lit(count))
    return rows.select("vec_id", "vector", block.alias("block")).groupBy("block").applyInArrow(build, _BLOCK)


def _search_block(queries: dict, candidates: dict, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """Per query its ``k`` best candidates of one block, ties to the smaller id, and how many were scored."""
    parts = []
    for side in (queries, candidates):
        ids = np.frombuffer(side["ids"], np.int64)
        vectors, places = (np.frombuffer(side[x], np.float64).reshape(len(ids), -1) for x in ("vectors", "places"))
        parts.append((ids, vectors, places, (vectors**2).sum(axis=1)))
    (q_ids, q, q_place, q_square), (c_ids, c, c_place, c_square) = parts
    c_inside = (c_place**2).sum(axis=1)
    for n, (query_id, least) in enumerate(zip(q_ids, np.frombuffer(queries["least"], np.float64), strict=True)):
        nearest = c_inside + (q_place[n] ** 2).sum() - 2 * c_place @ q_place[n]
        # Rounded places may lie a little off: the slack keeps the bound a bound.
        bound = (q_square[n] + c_square - nearest) / 2 + 1e-6 * (q_square[n] + c_square) + 1e-6
        order = np.flatnonzero(bound >= least)
        order = order[np.argsort(-bound[order], kind="stable")]
        ids, scores, scored = np.zeros(0, np.int64), np.zeros(0), 0
        for at in range(0, len(order), STEP):
            if len(scores) == k and bound[order[at]] < scores[-1]:
                break
            rows = order[at : at + STEP]
            rows = rows[c_ids[rows] != query_id]
            scored += len(rows)
            ids, scores = np.append(ids, c_ids[rows]), np.append(scores, c[rows] @ q[n])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
        yield int(query_id), ids, scores.astype(np.int64), scored


def likely_sample(rows: DataFrame, count: int) -> DataFrame:
    """Of the ``count`` ``rows``, about four times the sample: those whose ids hash lowest.

    Each task offers its own first vectors to the sample, and together these would grow with the number of tasks.
    """
    share = 4 * SAMPLE_VECTORS / max(1, count)
    return rows if share >= 1 else rows.where(F.xxhash64("vec_id") <= int((2 * share - 1) * (2**63 - 1024)))


def top_inner_products(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """For each vector of ``vectors`` (vec_id, vector) for which ``is_query`` holds, its ``k`` best others.

    Returns query_id, rank (from 1), vec_id and score, the inner product of the
    integer vectors; ties go to the smaller vec_id. Null vectors, vectors holding
    a null, and rows with a null vec_id take no part. Repeated rows count once, and no
    row with a query's own vec_id is among its others. A shorter vector counts as
    filled up with zeros. Squared lengths must stay below 2^52. Other columns are
    ignored, a query without other vectors has no rows, and an empty table gives none.
    """
    rows = materialize(vectors.where("vec_id is not null and vector is not null and forall(vector, x -> x is not null)").select("vec_id", "vector"))
    count, width = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    chosen = likely_sample(rows, count).orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(SAMPLE_VECTORS).collect()
    chosen = sorted({(x.vec_id, tuple(x.vector)) for x in chosen})
    sample = np.array([x[0] for x in chosen], np.int64), _matrix([x[1] for x in chosen] or [[0]], width)
    pivots = choose_pivots(sample[1])
    candidates = materialize(_blocks(rows, BLOCK_VECTORS, pivots))
    queries = _blocks(rows.where(is_query), BLOCK_QUERIES, pivots, sample, k)
    # Every query block visits every candidate block.
    number = candidates.agg(F.max("block")).first()[0] or 0
    visits = queries.select(F.struct("ids", "vectors", "places", "least").alias("queries"), F.explode(F.sequence(F.lit(0), F.lit(number))).alias("block"))
    # Spark sizes the visits like the vectors they come from, without their repeats, and would broadcast them.
    pairs = visits.hint("merge").join(candidates.select("block", F.struct("ids", "vectors", "places").alias("candidates")), "block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found = list(_search_block(batch.column("queries")[row].as_py(), batch.column("candidates")[row].as_py(), k))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat([x[0] for x in found], [len(x[1]) for x in found]).astype(np.int64)),
                        pa.array(np.concatenate([x[1] for x in found])),
                        pa.array(np.concatenate([x[2] for x in found])),
                    ],
                    ["query_id", "vec_id", "score"],
                )

    found = pairs.select("queries", "candidates").mapInArrow(run, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
