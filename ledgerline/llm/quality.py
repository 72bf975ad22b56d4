"""Text quality by pairwise ranking (Bradley-Terry).

Each document gets a strength, linear in measures of its text. The chance
that one document is preferred to another is the logistic function of the
difference of their strengths, and the weights are learned from pairs of a
good and a poor document, in which every labelled document takes part. A
quantile of all their strengths, the share of poor documents, separates what to
keep.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.labels import fold
from ledgerline.session import write_and_reread
from ledgerline.sources.tables import read_table

# Documents meet several others where there would be fewer pairs than this.
FEWEST_PAIRS = 100_000
# Rows with measures that may be broadcast; they are about 200 bytes each.
MEASURED_ROWS = 50_000
KEEP = 0.7


def _class_of_byte() -> np.ndarray:
    """Kind of each byte value: 0 other, 1 lower case, 2 upper case, 3 digit, 4 blank, 5 line end, 6 sentence mark, 7 other mark, 8 beyond ASCII."""
    kinds = np.zeros(256, np.int64)
    for kind, chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".,;:!?'\"()-", b"#$%&*+/<=>@[\\]^_`{|}~"), 1):
        kinds[list(chars)] = kind
    kinds[128:] = 8
    return kinds


BYTE_KINDS = _class_of_byte()


def measures(text: str | None) -> np.ndarray:
    """What the ranking sees of a text: shares of kinds of characters, repetition, lengths."""
    data = (text or "").encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    kinds = np.bincount(BYTE_KINDS, weights=counts, minlength=9) / max(1, len(data))
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    n = max(1, len(words))
    distinct, pairs = len(set(words)) / n, len(set(zip(words, words[1:], strict=False))) / max(1, n - 1)
    once = len(set(lines)) / max(1, len(lines))
    marks = [counts[list(b"|")].sum() / n, counts[list(b"#$%&*")].sum() / n, counts[list(b".!?")].sum() / n]
    return np.array([*np.sqrt(kinds), distinct, pairs, once, *np.minimum(marks, 2), np.log1p(len(words)) / 10, min(len(data) / n, 40) / 10, np.log1p(len(data) / max(1, len(lines))) / 10])


def measure_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, x): the measures of every text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([measures(text.as_py()) for text in batch.column(1)]).reshape(batch.num_rows, len(measures(None)))
            offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * rows.shape[1]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, rows.reshape(-1))], ["doc_id", "x"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, "doc_id long, x array<double>")


def _numbered(labelled: DataFrame) -> DataFrame:
    """``labelled`` with ``number``, which counts the rows of each label from 0, in an order that ids don't decide."""
    parts = int(labelled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = labelled.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    earlier = Window.partitionBy("label").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy("label", "part").count().select("label", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("label", "part").orderBy(F.xxhash64("doc_id"))
    return dealt.join(F.broadcast(before), ["label", "part"]).select("label", "x", (F.row_number().over(inside) - 1 + F.col("before")).alias("number"))


def ranking_pairs(labelled: DataFrame, good: int, poor: int) -> DataFrame:
    """(good, poor): measures of pairs of a good and a poor document; every row of ``labelled`` is in one at least.

    ``labelled`` has doc_id, label and x, with ``good`` rows of label 1 and ``poor`` ones of label 0.
    The more frequent label is dealt out in turn to the documents of the other.
    """
    many, few = max(good, poor), min(good, poor)
    turns = min(few, -(-FEWEST_PAIRS // many))
    # Stored, so that a repeated task finds the same numbers.
    numbered = write_and_reread(_numbered(labelled), "numbered_measures")
    frequent = F.lit(int(good >= poor))
    one = numbered.where(F.col("label") == frequent).select(F.col("x").alias("a"), F.explode(F.sequence("number", F.col("number") + turns - 1)).alias("turn"))
    two = numbered.where(F.col("label") != frequent).select(F.col("x").alias("b"), "number")
    met = one.withColumn("number", F.col("turn") % few).join(F.broadcast(two) if few <= MEASURED_ROWS else two, "number")
    return met.select(*[F.col(c).alias(name) for c, name in zip("ab", ("good", "poor") if good >= poor else ("poor", "good"), strict=True)])


def learn_weights(pairs: DataFrame) -> list[float]:
    """Weights of the measures under which the good document of each pair is the stronger one.

    That is logistic regression on the difference of the measures. Half of the
    differences are taken the other way round, so that both outcomes occur.
    """
    turned = F.pmod(F.xxhash64("good", "poor"), F.lit(2))
    difference = F.zip_with("good", "poor", lambda g, p: (g - p) * (1 - 2 * turned))
    rows = pairs.select(array_to_vector(difference).alias("features"), (1.0 - turned).alias("label"))
    return LogisticRegression(fitIntercept=False, regParam=1e-3, maxIter=100).fit(rows).coefficients.toArray().tolist()


def nth_smallest(values: DataFrame, n: int) -> float:
    """The ``n``-th smallest value, from 1, of ``values`` (one column, value).

    Approximate quantiles enclose it, and only what lies between them is counted one by one.
    """
    total, value = values.count(), F.col("value")
    margin, accuracy = 1e-3, 10_000
    low, high = values.agg(F.percentile_approx(value, [max(0.0, n / total - margin), min(1.0, n / total + margin)], accuracy)).first()[0]
    below = values.where(value < low).count()
    near = values.where(value.between(low, high)).groupBy("value").count().toPandas().sort_values("value")
    return float(near["value"].iloc[np.searchsorted(below + near["count"].cumsum(), n)])


def _strength(weights: list[float]) -> Column:
    return F.aggregate(F.zip_with("x", F.array(*map(F.lit, weights)), lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """(doc_id, score) for every row of ``docs``, learned from all of ``labels`` (doc_id, quality).

    The score is the chance, shifted to 0.7 at the separating quantile, that the
    document is preferred. Documents of the held-out fold are never learned from.
    NULL and empty texts get the score of their measures too; without labels of
    both kinds all scores are equal.
    """
    measured = write_and_reread(measure_documents(docs), "text_measures")
    known = labels.where((fold(folds) != held_out) & F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("label"))
    labelled = write_and_reread(measured.join(known, "doc_id"), "labelled_measures")
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    good, poor = counts.get(1, 0), counts.get(0, 0)
    if good and poor:
        weights = learn_weights(ranking_pairs(labelled, good, poor))
        # Halfway between two neighbours, so that as many are below as are poor.
        strengths = labelled.select(_strength(weights).alias("value"))
        border = (nth_smallest(strengths, poor) + nth_smallest(strengths, poor + 1)) / 2
    else:
        weights, border = [0.0] * len(measures(None)), float(poor > 0)
    return measured.select("doc_id", (1 / (1 + F.exp(F.lit(border) - _strength(weights) - float(np.log(KEEP / (1 - KEEP)))))).alias("score"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents whose quality score is below 0.7."""
    poor = write_and_reread(score_quality(docs, labels).where(F.col("score") < KEEP).select("doc_id").distinct(), "poor_documents")
    return docs.join(poor, "doc_id", "left_anti").select(docs.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents; a quarter of the labels is held out."""
    scores = score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return scores.select("doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= KEEP).cast("int").alias("predicted"))
