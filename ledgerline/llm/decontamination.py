"""Finding benchmark items in training text, re-parameterised ones included.

A test question leaks even if its numbers and names were swapped. So text is
first turned into a template: numbers, units after numbers, and names become
typed placeholders. Windows of five template words are hash-joined with those
of the benchmark. A document holds an item if it has at least 80% of the
item's windows and the swapped values are consistent: within one occurrence, a
value of the item always becomes the same value of the document. The occurrence
that agrees best decides; other text of the same form does not count against it.

A long piece of an item leaks it too: an unbroken run of its words is enough if
it is half of the item or more. Items of fewer than five words say too little as
templates. They are looked for word by word, as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.frames import broadcast_if_small
from ledgerline.session import write_and_reread
from ledgerline.sources.tables import read_table

WINDOW = 5
MIN_COVERAGE = 0.8
MIN_CONSISTENT = 0.8
# An unbroken run of windows that is enough by itself: its length, and its share of the item.
MIN_RUN = 20
MIN_RUN_SHARE = 0.5
# By how many words longer or shorter values may move the rest of an occurrence.
DRIFT = 20

# Units of measure and currencies that count as a placeholder after a number.
UNITS = "mm cm m km in ft mi g kg t lb oz ml l s min h ms kb mb gb tb usd eur gbp dollars euros percent miles meters metres kilometers kilometres grams kilograms litres liters hours minutes seconds days years".split()

# Marks in front of a word that stand for its type.
NAME, NUMBER, UNIT = "\x01", "\x02", "\x03"


# ASCII and general punctuation. It is dropped, so that "can't" and "cant" are one word.
PUNCTUATION = r"[!-/:-@\[-`{-~\u00A1-\u00BF\u2010-\u205E]+"


def _marked_words(docs: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and _marked: the words in lower case, parted by one space, each name, number and unit with its mark in front.

    A name is a capitalised word inside a sentence: after a word or comma and one space.
    """
    # Each pattern begins with a character that few places have, which makes the search fast.
    named = F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), r"\p{Lu}(?<=[\p{Ll}0-9,;]\x20.)(?=\p{L})", f"{NAME}$0")
    plain = F.lower(F.regexp_replace(named, PUNCTUATION, ""))
    spaced = docs.select(*keys, F.trim(F.regexp_replace(plain, r"\x20[\x09-\x0D\x20]+|[\x09-\x0D][\x09-\x0D\x20]*", " ")).alias("_plain"))
    numbered = F.regexp_replace("_plain", r"[0-9](?<![^\x20].)", f"{NUMBER}$0")
    united = F.regexp_replace(numbered, rf"(\x02[0-9]+\x20)(?=(?:{'|'.join(UNITS)})(?:\x20|$))", f"$1{UNIT}")
    return spaced.select(*keys, F.when(F.col("_plain").rlike("[0-9]"), united).otherwise(F.col("_plain")).alias("_marked"))


def template_windows(docs: DataFrame, keys: list[str]) -> DataFrame:
    """One row per window of five template words: ``keys``, at (its place), window (a hash).

    Texts of fewer than five words have no windows.
    """
    template = F.regexp_replace("_marked", r"([\x01\x02\x03])[^\x20]+", "$1")
    hashed = _marked_words(docs, keys).select(*keys, F.transform(F.split(template, " "), lambda w: F.xxhash64(w)).alias("_hashes"))
    # Taking the next words from the array after exploding it keeps this in generated code.
    placed = hashed.select(*keys, "_hashes", F.posexplode("_hashes").alias("at", "_first")).where(F.col("at") <= F.size("_hashes") - WINDOW)
    return placed.select(*keys, "at", F.xxhash64("_first", *[F.get("_hashes", F.col("at") + k) for k in range(1, WINDOW)]).alias("window"))


def _short_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a text and an item of fewer than five words that it holds as a whole: doc_id, text_key, item_id."""

    def words(rows: DataFrame, *keys: str) -> DataFrame:
        return _marked_words(rows, list(keys)).select(*keys, F.split(F.regexp_replace("_marked", "[\x01\x02\x03]", ""), " ").alias("words"))

    phrase = F.concat_ws(" ", "words")
    short = write_and_reread(words(benchmark, "item_id").where((F.size("words") < WINDOW) & (phrase != "")).select("item_id", phrase.alias("phrase")).distinct(), "short_items")
    lengths = [r[0] for r in short.select(F.size(F.split("phrase", " "))).distinct().collect()]
    if not lengths:
        return docs.select("doc_id", "text_key").limit(0).crossJoin(short.select("item_id").limit(0))

    def phrases(length: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size("words")), lambda at: F.concat_ws(" ", F.slice(F.col("words"), at, F.lit(length))))

    held = words(docs, "doc_id", "text_key").select("doc_id", "text_key", F.explode(F.array_distinct(F.concat(*map(phrases, lengths)))).alias("phrase"))
    return held.join(broadcast_if_small(short), "phrase").drop("phrase").distinct()


def _runs(matches: DataFrame, sizes: DataFrame) -> DataFrame:
    """Where a long enough run of an item's windows stands unbroken: text_key, item_id and spot."""
    order = Window.partitionBy("text_key", "item_id", "shift").orderBy("at")
    runs = matches.withColumn("run", F.col("at") - F.row_number().over(order)).groupBy("text_key", "item_id", "shift", "run").agg(F.count("*").alias("n"))
    long = runs.join(sizes, "item_id").where((F.col("n") >= MIN_RUN) & (F.col("n") >= MIN_RUN_SHARE * F.col("n_windows")))
    return long.select("text_key", "item_id", F.struct(F.lit(0).alias("kind"), F.col("shift").cast("long").alias("n")).alias("spot")).distinct()


def _slots(docs: DataFrame, key: str) -> DataFrame:
    """The placeholders of each text: ``key``, place, value."""
    words = _marked_words(docs, [key]).select(key, F.posexplode(F.split("_marked", " ")).alias("place", "value"))
    return words.where(F.col("value").rlike(r"^[\x01\x02\x03]"))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    Returns doc_id, item_id, text_key (hash of the document's text), coverage
    (share of the item's windows found) and consistent (share of swapped values
    that agree in the best occurrence; 1 where there are none). Repeated rows give
    one pair. Items of fewer than five words must occur word for word; those
    without words match nothing.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    items = write_and_reread(template_windows(benchmark, ["item_id"]), "benchmark_windows")
    wanted = items.select("item_id", "window").distinct()
    sizes = items.groupBy("item_id").agg(F.countDistinct("window").alias("n_windows"))
    pair = ["doc_id", "text_key", "item_id"]
    met = template_windows(keyed, ["doc_id", "text_key"]).join(broadcast_if_small(write_and_reread(wanted, "benchmark_hashes")), "window")
    found = met.groupBy(*pair).agg(F.countDistinct("window").alias("found")).join(sizes, "item_id")
    covered = write_and_reread(found.select(*pair, (F.col("found") / F.col("n_windows")).alias("coverage")).where(F.col("coverage") >= MIN_RUN_SHARE), "benchmark_cover")

    # Only documents that hold half of an item or more are read again, for the values in its slots.
    again = keyed.join(broadcast_if_small(covered.select("text_key").distinct()), "text_key", "left_semi").select("text_key", "text").dropDuplicates(["text_key"])
    pairs = covered.select("text_key", "item_id").distinct()
    theirs = template_windows(again, ["text_key"]).withColumnRenamed("at", "doc_at")
    both = theirs.join(pairs, "text_key").join(items, ["item_id", "window"])
    both = write_and_reread(both.select("text_key", "item_id", "window", "at", (F.col("doc_at") - F.col("at")).alias("shift")).distinct(), "benchmark_matches")

    # An occurrence has one shift between the places in document and item, or close ones if
    # values differ in length, or is spread over the document. Stretches of shifts overlap by half.
    stretch = F.floor(F.col("shift") / DRIFT)
    spots = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), n.cast("long").alias("n")) for kind, n in ((0, F.col("shift")), (1, stretch), (1, stretch + 1), (2, F.lit(0)))])).alias("spot")
    spot = ["text_key", "item_id", "spot"]
    full = both.select("*", spots).groupBy(*spot).agg(F.countDistinct("window").alias("found")).join(sizes, "item_id").where(F.col("found") / F.col("n_windows") >= MIN_COVERAGE)
    full = full.select(*spot).unionByName(_runs(both.select("text_key", "item_id", "shift", "at").distinct(), sizes)).distinct()
    places = both.select("text_key", "item_id", "shift", F.explode(F.sequence("at", F.col("at") + WINDOW - 1)).alias("place")).distinct()
    item_slots = _slots(benchmark, "item_id").withColumnRenamed("value", "item_value")
    doc_slots = _slots(again, "text_key").withColumnsRenamed({"value": "doc_value", "place": "doc_place"})
    slots = places.join(item_slots, ["item_id", "place"]).withColumn("doc_place", F.col("place") + F.col("shift")).join(doc_slots, ["text_key", "doc_place"])
    # Where several places of the document match one of the item, that in the largest piece counts.
    pieces = both.groupBy("text_key", "item_id", "shift").agg(F.count("*").alias("size"))
    value = F.max(F.struct("size", "shift", "item_value", "doc_value")).alias("value")
    values = slots.join(pieces, ["text_key", "item_id", "shift"]).select("*", spots).groupBy(*spot, "place").agg(value).select(*spot, "value.*")
    counts = values.groupBy(*spot, "shift", "item_value", "doc_value").agg(F.count("*").alias("n"))
    agreeing = counts.groupBy(*spot, "shift", "item_value").agg(F.max("n").alias("most"), F.sum("n").alias("n"))
    consistent = agreeing.groupBy(*spot).agg((F.sum("most") / F.sum("n")).alias("consistent"))
    best = full.join(consistent, spot, "left").groupBy("text_key", "item_id").agg(F.max(F.coalesce("consistent", F.lit(1.0))).alias("consistent"))
    scored = covered.join(best, ["text_key", "item_id"])
    short = _short_items(keyed, benchmark).withColumns({"coverage": F.lit(1.0), "consistent": F.lit(1.0)})
    return scored.where(F.col("consistent") >= MIN_CONSISTENT).select(*pair, "coverage", "consistent").unionByName(short)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    found = write_and_reread(find_benchmark_items(docs, benchmark).select("text_key").distinct(), "contaminated")
    return docs.join(broadcast_if_small(found), F.xxhash64(docs["text"]) == found["text_key"], "left_anti")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_benchmark_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")).drop("text_key")
