"""Approximate nearest neighbours by cosine, with an inverted multi-index.

Unit vectors are cut in two halves, and each half is quantised on its own with
a small codebook. A pair of centroids is a cell; 64 centroids a half make 4,096
cells. A query visits cells in order of the summed distance of its halves to
the centroids, found with a heap, until they hold a set share of all vectors.
What they hold is ranked by exact cosine.

Equal vectors are stored and searched once, with the few smallest ids that a
result can need, so a vector repeated a billion times costs no more than one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import write_and_reread
from ledgerline.sources.tables import read_table

# The codebooks are fitted on this many distinct vectors at most; all vectors are indexed.
SAMPLE = 20_000
CENTROIDS = 64
# Share of all vectors, and least number, that a query looks at.
SHARE, LEAST = 0.45, 2_000
# Vectors and queries of a cell that meet in one task.
BLOCK = 8_192


def valid_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) without vectors that are NULL, zero or hold NULL or non-finite components."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.select("vec_id", x.cast("array<double>").alias("embedding")).where(x.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(x, lambda v: v != 0))


def fit_codebook(points: np.ndarray, centroids: int, rounds: int = 15, seed: int = 1) -> np.ndarray:
    """Centroids of ``points`` by k-means."""
    random = np.random.default_rng(seed)
    centres = points[random.choice(len(points), min(centroids, len(points)), replace=False)].copy()
    for _ in range(rounds):
        nearest = _distances(points, centres).argmin(axis=1)
        sums, counts = np.zeros_like(centres), np.bincount(nearest, minlength=len(centres))
        np.add.at(sums, nearest, points)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points**2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres**2).sum(axis=1)


def _halves(embeddings: list) -> tuple[np.ndarray, np.ndarray]:
    x = np.array(embeddings, dtype=float)
    x /= np.linalg.norm(x / np.abs(x).max(axis=1, keepdims=True), axis=1, keepdims=True) * np.abs(x).max(axis=1, keepdims=True)
    cut = x.shape[1] // 2
    return x[:, :cut], x[:, cut:]


def cells_in_order(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, enough: float) -> list[int]:
    """Non-empty cells by summed distance, until they hold ``enough`` vectors.

    ``first`` and ``second`` are a query's distances to the centroids of each
    half, ``sizes`` the number of vectors by cell. A pair enters the heap once
    its two better neighbours, one step back in either half, have left it.
    """
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, done, found, held = [(first[a[0]] + second[b[0]], 0, 0)], np.zeros((len(a) + 1, len(b) + 1), bool), [], 0
    done[-1, :] = done[:, -1] = True
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        done[i, j] = True
        cell = int(a[i] * len(b) + b[j])
        if sizes[cell]:
            found.append(cell)
            held += sizes[cell]
        if i + 1 < len(a) and done[i + 1, j - 1]:
            heapq.heappush(heap, (first[a[i + 1]] + second[b[j]], i + 1, j))
        if j + 1 < len(b) and done[i - 1, j + 1]:
            heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
    return found


def best_matches(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per query its ``k`` best rows of ``vectors`` by cosine, ties to smaller ``ids``: (query, row, cosine)."""
    norms, lengths = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    rough = (queries / lengths[:, None]) @ (vectors / norms[:, None]).T
    k = min(k, len(vectors))
    # The product's last bits depend on the blocks it is computed in, so what is near the border is ranked by exact sums.
    border = np.partition(rough, -k, axis=1)[:, -k] - 1e-9
    q, v = np.nonzero(rough >= border[:, None])
    score = np.einsum("ij,ij->i", queries[q], vectors[v]) / (lengths[q] * norms[v])
    order = np.lexsort((ids[v], -score, q))
    q, v, score = q[order], v[order], score[order]
    keep = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[keep], v[keep], score[keep]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, share: float = SHARE) -> DataFrame:
    """The ``k`` nearest vectors found for each query: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding. The score is the cosine, in double
    precision; ties go to the smaller id. A vector is no neighbour of a query with
    its own id. Vectors that are NULL, zero or not finite take no part, nor do rows
    without an id. All vectors have one length.
    """
    spark = vectors.sparkSession
    good = valid_vectors(vectors).where("vec_id IS NOT NULL")
    # One more than k, as a query may find itself.
    first_ids = good.withColumn("n", F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))).where(F.col("n") <= k + 1)
    distinct = write_and_reread(first_ids.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct_vectors")
    sample = distinct.orderBy(F.xxhash64("embedding")).limit(SAMPLE).select("embedding").toPandas()["embedding"].tolist()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not sample:
        return empty
    books = [fit_codebook(half, CENTROIDS) for half in _halves(sample)]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (_distances(half, book).argmin(axis=1) for half, book in zip(_halves(batch.column(0).to_pylist()), books, strict=True))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(a * len(books[1]) + b, pa.int32())], ["embedding", "ids", "cell"])

    index = write_and_reread(distinct.mapInArrow(assign, "embedding array<double>, ids array<long>, cell int"), "vector_index")
    # One row per cell at most: a size that does not grow with the data.
    sizes = np.zeros(len(books[0]) * len(books[1]), np.int64)
    for row in index.groupBy("cell").count().collect():
        sizes[row["cell"]] = row["count"]
    enough = max(LEAST, share * sizes.sum())

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                a, b = (_distances(half, book) for half, book in zip(_halves(part.column(1).to_pylist()), books, strict=True))
                cells = [cells_in_order(x, y, sizes, enough) for x, y in zip(a, b, strict=True)]
                row = np.repeat(np.arange(len(cells)), list(map(len, cells)))
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(row)), part.column(1).take(pa.array(row)), pa.array(np.concatenate(cells), pa.int32())], ["query", "embedding", "cell"])

    asked = write_and_reread(valid_vectors(queries).where("vec_id IS NOT NULL").select(F.col("vec_id").alias("query_id"), "embedding"), "query_vectors")
    one_each = asked.groupBy("embedding").agg(F.min("query_id").alias("query")).select("query", "embedding")
    visits = write_and_reread(one_each.mapInArrow(visit, "query long, embedding array<double>, cell int"), "cell_visits")

    # Large cells are dealt out in blocks: every block of vectors meets every block of queries of its cell.
    blocks = index.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("v_blocks")).join(visits.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("q_blocks")), "cell")
    blocks = F.broadcast(write_and_reread(blocks, "cell_blocks"))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("embedding"), F.col(own)).cast("int").alias(own)
        return rows.join(blocks, "cell").select(*rows.columns, block, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))

    def rank(q: pd.DataFrame, v: pd.DataFrame) -> pd.DataFrame:
        if q.empty or v.empty:
            return pd.DataFrame({"query": [], "ids": [], "score": []})
        least = np.array([x[0] for x in v["ids"]])
        at, row, score = best_matches(np.stack(q["embedding"]), np.stack(v["embedding"]), least, k + 1)
        return pd.DataFrame({"query": q["query"].to_numpy()[at], "ids": v["ids"].to_numpy()[row], "score": score})

    keys = ["cell", "v_blocks", "q_blocks"]
    pairs = dealt(visits, "q_blocks", "v_blocks").groupBy(*keys).cogroup(dealt(index, "v_blocks", "q_blocks").groupBy(*keys))
    found = pairs.applyInPandas(rank, "query long, ids array<long>, score double").select("query", "score", F.explode("ids").alias("vec_id"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    top = write_and_reread(found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1).groupBy("query").agg(F.collect_list(F.struct("n", "vec_id", "score")).alias("top")), "neighbours")
    answers = top.join(one_each, "query").join(asked, "embedding")
    others = F.slice(F.filter(F.sort_array("top"), lambda t: t["vec_id"] != F.col("query_id")), 1, k)
    return answers.select("query_id", F.posexplode(others).alias("at", "t")).select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "t.vec_id", "t.score")


def neighbours_of_every_fiftieth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of each vector whose id is divisible by 50."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
