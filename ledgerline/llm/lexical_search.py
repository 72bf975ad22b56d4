"""The best documents for each of many queries, by the words that they share.

A word counts the more, the fewer documents have it, and the oftener it stands
in a short document. All documents are ranked for all queries exactly, without
comparing each with each. Both sides are arranged as trees:

* queries that share rare words are put together, and every node of their tree
  holds the highest weight of each word below it;
* the documents of a batch likewise, with the highest strength of each word.

The product of two nodes bounds the score of every pair below them. If it is less
than the weakest score that still counts for the node's queries, no pair below
can matter, and the whole batch of pairs is left out at once.

Texts are read once and kept as counts of the words that queries have.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.frames import column
from ledgerline.session import write_and_reread
from ledgerline.sources.tables import read_table

# Queries that are searched together; more are taken in turns.
QUERIES = 1_000
# Children of a node in either tree, and the table of words by documents that is built at a time.
BRANCHES, CELLS = 16, 4 << 20
# Share of the documents that the first bounds come from. All documents are searched afterwards.
FIRST_LOOK = 0.01

# Every ASCII character but letters and digits parts words; only A-Z change.
WORD_BYTES = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
COUNTS = "doc_id long, n long, words array<int>, counts array<int>"
FOUND = "query int, doc_id long, score long"


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, ASCII letters in lower case."""
    return (text or "").encode().translate(WORD_BYTES).split(b" ")


def count_words(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, words, counts) of every row: the number of its words, and how often those of ``vocabulary`` occur."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, words, counts = [], [], []
            for text in batch["text"]:
                found = Counter(words_of(text.as_py()))
                sizes.append(found.total() - found.pop(b"", 0))
                known = {vocabulary[w]: k for w, k in found.items() if w in vocabulary}
                words.append(list(known))
                counts.append(list(known.values()))
            lists = [pa.array(x, pa.list_(pa.int32())) for x in (words, counts)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "words", "counts"])

    return docs.select(column(docs, "doc_id").cast("long").alias("doc_id"), column(docs, "text").alias("text")).mapInArrow(count, COUNTS)


class QueryTree:
    """Queries as a tree whose nodes hold the highest weight of each word below them.

    ``levels`` run from single queries up to the root; a node is (words, weights,
    children, queries), children being places in the level below.
    """

    def __init__(self, queries: list[np.ndarray], weights: np.ndarray):
        rarest = [max(((weights[w], w) for w in words), default=(0, 0)) for words in queries]
        order = sorted(range(len(queries)), key=rarest.__getitem__)
        self.levels = [[(queries[q], weights[queries[q]], [], np.array([q])) for q in order]]
        while len(self.levels[-1]) > 1:
            below = self.levels[-1]
            nodes = []
            for start in range(0, len(below), BRANCHES):
                group = below[start : start + BRANCHES]
                words = np.unique(np.concatenate([node[0] for node in group]))
                nodes.append((words, weights[words], range(start, start + len(group)), np.concatenate([node[3] for node in group])))
            self.levels.append(nodes)


class Best:
    """The best documents of each query so far, and the score that a further one has to reach."""

    def __init__(self, bounds: np.ndarray, k: int):
        self.k = k
        self.weakest = np.maximum(bounds, 1)
        self.ids = [np.zeros(0, np.int64) for _ in bounds]
        self.scores = [np.zeros(0, np.int64) for _ in bounds]

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.ids[query], ids), np.append(self.scores[query], scores)
        best = np.lexsort((ids, -scores))[: self.k]
        self.ids[query], self.scores[query] = ids[best], scores[best]
        if len(best) == self.k:
            self.weakest[query] = max(self.weakest[query], self.scores[query][-1])


def document_levels(strength: np.ndarray) -> list[np.ndarray]:
    """The rows of ``strength`` (documents by words), then the maxima of ever larger groups of them."""
    levels = [strength]
    while len(levels[-1]) > BRANCHES:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), BRANCHES)))
    return levels


def search_batch(ids: np.ndarray, strength: np.ndarray, tree: QueryTree, best: Best) -> None:
    """Bring ``best`` up to date with one batch of documents."""
    levels = document_levels(strength)

    def visit(level: int, node: int, depth: int, docs: np.ndarray) -> None:
        words, weights, children, queries = tree.levels[level][node]
        # Products and sums stay below 2**53, so they are exact in floating point.
        bound = levels[depth][np.ix_(docs, words)].astype(np.float64) @ weights
        near = bound >= best.weakest[queries].min()
        if not near.any():
            return
        docs = docs[near]
        if children:
            for child in children:
                visit(level - 1, child, depth, docs)
        elif depth:
            below = (docs[:, None] * BRANCHES + np.arange(BRANCHES)).ravel()
            visit(level, node, depth - 1, below[below < len(levels[depth - 1])])
        else:
            best.add(int(queries[0]), ids[docs], bound[near].astype(np.int64))

    visit(len(tree.levels) - 1, 0, len(levels) - 1, np.arange(len(levels[-1])))


def _search(counted: DataFrame, queries: list[np.ndarray], weights: np.ndarray, bounds: np.ndarray, k: int) -> DataFrame:
    """(query, doc_id, score) of the documents of each task that may be among the ``k`` best of all."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, best = QueryTree(queries, weights), Best(bounds, k)
        size = max(BRANCHES, CELLS // len(weights))
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                words, counts = part["words"].flatten().to_numpy(), part["counts"].flatten().to_numpy().astype(np.int64)
                row = np.repeat(np.arange(part.num_rows), part["words"].value_lengths().to_numpy())
                strength = np.zeros((part.num_rows, len(weights)), np.float32)
                strength[row, words] = 10**9 * counts // (1000 * counts + 20 * part["length"].to_numpy()[row])
                # Documents whose strongest word is the same become neighbours.
                order = np.argsort((strength * weights.astype(np.float32)).argmax(axis=1), kind="stable")
                search_batch(part["doc_id"].to_numpy(zero_copy_only=False)[order], strength[order], tree, best)
        for query, ids in enumerate(best.ids):
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query, np.int32)), pa.array(ids), pa.array(best.scores[query])], ["query", "doc_id", "score"])

    return counted.mapInArrow(search, FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_block(docs: DataFrame, queries: list, k: int) -> DataFrame:
    """(item_id, rank, doc_id, score) for a bounded number of queries: (item_id, words)."""
    vocabulary = {word: i for i, word in enumerate(sorted({w for _, words in queries for w in words}))}
    counted = write_and_reread(count_words(docs, vocabulary), "word_counts").where("n > 0 AND doc_id IS NOT NULL")
    total, length = counted.agg(F.count("*"), F.sum("n")).first()
    holders = dict(counted.select(F.explode("words").alias("word")).groupBy("word").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * holders.get(i, 0) + 1))) for i in range(len(vocabulary))], np.float64)
    # A document's length against the average, which is 100: half of it counts.
    average = F.expr(f"50 + ((50 * n * {total}L) div {length or 1}L)")
    counted = counted.where(F.size("words") > 0).select("doc_id", "words", "counts", average.alias("length"))
    coded = [np.array([vocabulary[w] for w in words], np.int64) for _, words in queries]
    first = _best(_search(counted.sample(FIRST_LOOK, seed=1), coded, weights, np.zeros(len(coded), np.int64), k), k)
    bounds = np.zeros(len(coded), np.int64)
    for query, score in first.where(F.col("rank") == k).select("query", "score").collect():
        bounds[query] = score
    found = _best(_search(counted, coded, weights, bounds, k), k)
    names = docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(queries)], "query int, item_id long")
    return found.join(F.broadcast(names), "query").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents of each item: (item_id, rank, doc_id, score).

    Equal scores are ranked by doc_id; documents that share no word with an item,
    or score nothing, don't appear. Rows of ``items`` with the same item_id are one
    query with the words of all. Texts without words match nothing, and documents
    without an id take no part. Items are taken in turns of a fixed number, so
    what every task gets to know of them is bounded.
    """
    schema = "item_id long, rank int, doc_id long, score long"
    results = docs.sparkSession.createDataFrame([], schema)
    queries: dict = {}

    def searched() -> DataFrame:
        return results.unionByName(write_and_reread(_search_block(docs, list(queries.items()), k), "best_documents"))

    for item, text in items.select(column(items, "item_id").cast("long"), column(items, "text")).orderBy(column(items, "item_id")).toLocalIterator():
        if item not in queries and len(queries) == QUERIES:
            results = searched()
            queries.clear()
        words = set(words_of(text)) - {b""}
        if words:
            queries[item] = queries.get(item, set()) | words
    return searched() if queries else results


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    return best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
