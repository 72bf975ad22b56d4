"""Near-duplicate documents: SuperMinHash signatures, banding, exact confirmation, components.

A document is the set of its word shingles. Two documents are linked if their
sets' Jaccard similarity reaches a threshold, and linked documents form groups.

1. Each distinct set gets a SuperMinHash signature. Each element ranks the
   signature's places by a random permutation of its own; the ranks of one
   element exclude each other, which gives estimates of lower variance than
   independent hashes, and lets an element stop as soon as its next rank
   can't be a minimum anywhere.
2. Bands of the signature put similar sets into common buckets.
3. In each bucket everything is compared with one hub, the set that shares most
   buckets with others, on the full sets. So groups of copies cost a comparison
   per member, not one per pair.
4. Only sets that this leaves outside the hub's group go on. They are compared with
   more and more of their bucket, until they join the group or have met all others.
5. Texts filled into one template are alike, but often not enough to be linked.
   Sets of crowded buckets that hold too many shingles of their own to reach the
   threshold are not compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.frames import broadcast_if_small, column
from ledgerline.llm.graph import connected_components
from ledgerline.session import write_and_reread
from ledgerline.sources.tables import read_table

# A signature of ROWS * COLUMNS places is banded twice, along and across, each band having ROWS places.
ROWS, COLUMNS = 7, 28
BANDS = 2 * COLUMNS

# Sketches hold 4 bits of each place, as bit planes of 4 words.
SKETCH_BITS, SKETCH_WORDS = 4, 4

# In buckets of up to this many sets all are compared without a look at what they share.
FEW_SETS = 16

# Elements hashed at once; bounds memory on very long texts.
CHUNK = 1 << 16


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    """Hashes of words, remembered; words repeat."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h


def shingle_set(text: str | None, size: int, hashes: _WordHashes) -> np.ndarray:
    """Sorted distinct hashes of ``size``-word shingles.

    Words are what stands between white space, A-Z in lower case. With fewer
    words than ``size`` the whole sequence is one shingle; without any the set is empty.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(size, len(h))
    shingles = np.full(len(h) - width + 1, width, np.uint64)
    for i in range(width):
        shingles = _mix(shingles + h[i : len(h) - width + 1 + i])
    return np.unique(shingles)


def superminhash(sets: list[np.ndarray], places: int) -> np.ndarray:
    """SuperMinHash signatures, one row per set of 64-bit elements; an empty set's is infinite.

    Rank j of an element is a random number in [j, j + 1) at the j-th place of
    its permutation, which is shuffled only as far as it is used. The elements
    of all sets take their ranks together.
    """
    signatures = np.full((len(sets), places), np.inf)
    flat = signatures.reshape(-1)
    elements = np.concatenate([*sets, np.empty(0, np.uint64)])
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for start in range(0, len(elements), CHUNK):
        chunk, owner = elements[start : start + CHUNK], owners[start : start + CHUNK]
        first, last = owner[0], owner[-1] + 1
        order = np.tile(np.arange(places, dtype=np.uint8 if places <= 256 else np.uint16), (len(chunk), 1))
        live = np.arange(len(chunk))
        for j in range(places):
            # A set whose largest minimum is below j can't change any more.
            changing = signatures[first:last].max(axis=1) >= j
            live = live[changing[owner[live] - first]]
            if not len(live):
                break
            random = _mix(chunk[live] + np.uint64((j + 1) * 0x9E3779B97F4A7C15 % 2**64))
            swap = j + ((_mix(random) >> np.uint64(32)) * np.uint64(places - j) >> np.uint64(32)).astype(np.int64)
            place = order[live, swap]
            order[live, swap] = order[live, j]
            np.minimum.at(flat, owner[live] * places + place, j + (random >> np.uint64(11)) * 2.0**-53)
    return signatures


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit bucket number per signature and band."""
    places = signatures.view(np.uint64)
    parts = np.concatenate([places.reshape(-1, COLUMNS, ROWS), places.reshape(-1, ROWS, COLUMNS).transpose(0, 2, 1)], axis=1)
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(parts), 1))
    for i in range(ROWS):
        keys = _mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
    return keys.view(np.int64)


def sketches(signatures: np.ndarray) -> np.ndarray:
    """The lowest bits of each place, as SKETCH_BITS bit planes of SKETCH_WORDS 64-bit words."""
    places = signatures.view(np.uint64)
    planes = np.zeros((len(places), SKETCH_BITS, SKETCH_WORDS * 64), np.uint8)
    for bit in range(SKETCH_BITS):
        planes[:, bit, : places.shape[1]] = (_mix(places) >> np.uint64(bit)) & np.uint64(1)
    return np.packbits(planes, axis=2).view(np.int64).reshape(len(places), -1)


def most_different(percent: int) -> int:
    """Places in which sketches of sets with that similarity differ at most: the mean and six standard deviations."""
    places, chance = ROWS * COLUMNS, (1 - percent / 100) * (1 - 2.0**-SKETCH_BITS)
    return math.ceil(places * chance + 6 * math.sqrt(places * chance * (1 - chance)))


def _differing_places(x: Column, y: Column) -> Column:
    """In how many places two sketches differ."""
    total = F.lit(0)
    for word in range(SKETCH_WORDS):
        differ = F.lit(0).cast("long")
        for bit in range(SKETCH_BITS):
            at = bit * SKETCH_WORDS + word
            differ = differ.bitwiseOR(F.get(x, F.lit(at)).bitwiseXOR(F.get(y, F.lit(at))))
        total = total + F.bit_count(differ)
    return total


def _signed(docs: DataFrame, size: int) -> DataFrame:
    """Per row: doc_id, text_key, n_shingles, set_key (128 bits that identify the set), buckets, sketch."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            sets = [shingle_set(text.as_py(), size, hashes) for text in batch.column(2)]
            counts = pa.array([len(s) for s in sets], pa.int64())
            keys = pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary())
            signatures = superminhash(sets, ROWS * COLUMNS)
            row = np.arange(len(sets) + 1, dtype=np.int32)
            buckets = pa.ListArray.from_arrays(row * BANDS, band_keys(signatures).reshape(-1))
            sketch = pa.ListArray.from_arrays(row * SKETCH_BITS * SKETCH_WORDS, sketches(signatures).reshape(-1))
            columns = [batch.column(0), batch.column(1), counts, keys, buckets, sketch]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n_shingles", "set_key", "buckets", "sketch"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(sign, "doc_id long, text_key long, n_shingles long, set_key binary, buckets array<long>, sketch array<long>")


def _full_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """(set_key, elements) of the ``wanted`` (set_key, text_key), from the texts."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            sets = [shingle_set(text.as_py(), size, hashes).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["set_key", "elements"])

    texts = docs.select(F.xxhash64("text").alias("text_key"), "text").join(broadcast_if_small(wanted), "text_key").select("set_key", "text")
    # Copies of a text give the same set, and one is enough.
    return texts.mapInArrow(build, "set_key binary, elements binary").dropDuplicates(["set_key"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) with 100 * |intersection| >= ``percent`` * |union|."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                common = len(x) + len(y) - len(np.union1d(x, y))
                linked.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    one = sets.select(F.col("set_key").alias("a"), F.col("elements").alias("x"))
    two = sets.select(F.col("set_key").alias("b"), F.col("elements").alias("y"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "x", "y").mapInArrow(compare, "a binary, b binary")


def _with_own_elements(members: DataFrame, sets: DataFrame) -> DataFrame:
    """``members`` (bucket, set_key, size, ...) with ``own``: how many elements of the set no other set of the bucket has.

    Buckets of few sets aren't worth the count and get 0, which is always safe.
    """
    crowd = members.where(F.col("size") > FEW_SETS).select("set_key").distinct()
    # Short numbers stand for the sets; stored, so that a repeated task gives the same ones.
    numbered = write_and_reread(crowd.withColumn("number", F.monotonically_increasing_id()), "crowded_sets")
    if numbered.isEmpty():
        return members.withColumn("own", F.lit(0).cast("long"))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, elements in zip(batch.column(0), batch.column(1), strict=True):
                found = np.frombuffer(elements.as_buffer(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.full(len(found), number.as_py()))], ["element", "number"])

    held = numbered.join(sets, "set_key").select("number", "elements").mapInArrow(spread, "element long, number long")
    single = held.groupBy("element").agg(F.min("number").alias("number"), F.max("number").alias("most")).where("number = most")
    own = numbered.join(single.groupBy("number").agg(F.count("*").alias("own")), "number").select("set_key", "own")
    return members.join(own, "set_key", "left").withColumn("own", F.when(F.col("size") > FEW_SETS, F.coalesce("own", F.lit(0))).otherwise(0))


def _may_be_linked(percent: int) -> Column:
    """Whether a set (n, own, sketch) and a hub (hub_n, hub_own, hub_sketch) can be similar enough.

    They have nothing in common that is one's own, and what they have in common counts once in their union.
    """
    common = F.least(F.col("n") - F.col("own"), F.col("hub_n") - F.col("hub_own"))
    return (common * 100 >= (F.col("n") + F.col("hub_n") - common) * percent) & (_differing_places(F.col("sketch"), F.col("hub_sketch")) <= most_different(percent))


def _with_group(rows: DataFrame, groups: DataFrame, key: str, name: str) -> DataFrame:
    """``rows`` with the group of the set in column ``key``; a set without links is its own group."""
    return rows.join(groups.select(F.col("node").alias(key), F.col("component").alias(name)), key, "left").withColumn(name, F.coalesce(name, key))


def _loose(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``members`` that aren't in the group of their bucket's first hub."""
    rows = _with_group(_with_group(members, groups, "set_key", "component"), groups, "first_hub", "first_group")
    return rows.where("component != first_group").select(*members.columns)


def _groups_of_similar(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, component) of all linked sets among the ``members`` (bucket, set_key, n, size, weight, sketch) of shared buckets."""

    def as_hub(rows: DataFrame) -> DataFrame:
        return rows.select("bucket", *[F.col(c).alias(h) for c, h in (("set_key", "hub"), ("n", "hub_n"), ("own", "hub_own"), ("sketch", "hub_sketch"))])

    def ordered(pairs: DataFrame) -> DataFrame:
        return pairs.where(_may_be_linked(percent)).select(F.least("set_key", "hub").alias("a"), F.greatest("set_key", "hub").alias("b")).distinct()

    new = members.withColumn("own", F.lit(0).cast("long"))
    first = new.groupBy("bucket").agg(F.max(F.struct("weight", "set_key", "n", "own", "sketch")).alias("hub")).select("bucket", "hub.*")
    first = write_and_reread(as_hub(first), "hubs")
    tested = write_and_reread(ordered(new.join(first, "bucket").where("set_key != hub")), "pairs")
    links = write_and_reread(_confirmed(tested, sets, percent), "near_links")
    groups = write_and_reread(connected_components(links), "near_groups")

    # Two sets that are both in the first hub's group need no comparison, now or later. So of every
    # other pair one set at least is loose until both have been hubs.
    placed = members.drop("weight").join(first.select("bucket", F.col("hub").alias("first_hub")), "bucket")
    unsettled = write_and_reread(_loose(placed, groups).select("bucket").distinct(), "open_buckets")
    placed = write_and_reread(_with_own_elements(write_and_reread(placed.join(broadcast_if_small(unsettled), "bucket"), "bucket_members"), sets), "own_elements")
    least = placed.groupBy("bucket").agg(F.min("n").alias("least"))
    shared = F.col("n") - F.col("own")
    possible = shared * 100 >= (F.col("n") + F.greatest(F.col("least") - shared, F.lit(0))) * percent
    loose = write_and_reread(_loose(placed, groups).join(least, "bucket").where(possible).drop("least"), "loose_sets")
    turn = F.pmod(F.xxhash64("set_key"), F.col("size"))
    done, hubs = 0, FEW_SETS
    while not loose.isEmpty():
        chosen = _with_group(as_hub(placed.where((turn >= done) & (turn < hubs))), groups, "hub", "hub_component")
        pairs = ordered(_with_group(loose, groups, "set_key", "component").join(chosen, "bucket").where("component != hub_component"))
        pairs = write_and_reread(pairs.join(tested, ["a", "b"], "left_anti"), "pairs")
        found = write_and_reread(_confirmed(pairs, sets, percent), "near_links")
        tested = tested.unionByName(pairs)
        done, hubs = hubs, hubs * 16
        loose = loose.where(F.col("size") > done)
        if not found.isEmpty():
            links = links.unionByName(found)
            groups = write_and_reread(connected_components(links), "near_groups")
            loose = write_and_reread(_loose(loose, groups), "loose_sets")
    return groups


def _grouped(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """One row per document: doc_id, text_key, n_shingles, component (a set_key of the group), component_id (its smallest doc_id).

    Documents without words have no component.
    """
    signed = write_and_reread(_signed(docs, shingle_words), "signatures")
    sets = signed.where("n_shingles > 0").groupBy("set_key").agg(F.first("n_shingles").alias("n"), F.min("text_key").alias("text_key"), F.first("buckets").alias("buckets"), F.first("sketch").alias("sketch"), F.min("doc_id").alias("least_doc"))
    sets = write_and_reread(sets, "shingle_sets")
    members = sets.select("set_key", "n", F.explode("buckets").alias("bucket"))
    # Most buckets hold one set. The few others are sent to the memberships, which stay where they are.
    shared = write_and_reread(members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "bucket_sizes")
    crowded = write_and_reread(members.join(broadcast_if_small(shared), "bucket"), "shared_buckets")
    weight = crowded.groupBy("set_key").agg(F.sum("size").alias("weight"))
    members = write_and_reread(crowded.join(weight.join(sets.select("set_key", "sketch"), "set_key"), "set_key"), "bucket_members")
    wanted = write_and_reread(weight.select("set_key").join(sets.select("set_key", "text_key"), "set_key"), "candidates")
    full = write_and_reread(_full_sets(docs, wanted, shingle_words), "full_sets")
    groups = _groups_of_similar(members, full, percent)
    joined = _with_group(sets.select("set_key", "least_doc"), groups, "set_key", "component")
    labelled = joined.join(joined.groupBy("component").agg(F.min("least_doc").alias("component_id")), "component").select("set_key", "component", "component_id")
    return signed.select("doc_id", "text_key", "n_shingles", "set_key").join(labelled, "set_key", "left").drop("set_key")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest doc_id in the group; that document is the
    one ``kept``. Documents without words are linked with nothing. Rows without
    a doc_id are grouped too, and kept only where no document of the group has one.
    """
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return _grouped(docs, shingle_words, percent).select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def remove_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, that with the smallest doc_id.

    Rows without a doc_id come last. Among equal ids the text's hash decides, and
    of rows that agree in both any one stays. Documents without words all stay.
    """
    rows = _grouped(docs, shingle_words, percent).where("n_shingles > 0").groupBy("component", "doc_id", "text_key").agg(F.count("*").alias("n"))
    rows = write_and_reread(rows, "near_rows")
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("text_key"))
    first = rows.groupBy("component").agg(F.min_by("text_key", order).alias("first_text"), F.min("doc_id").alias("first_doc"), F.count("*").alias("members"), F.max("n").alias("most")).where("members > 1 OR most > 1")
    surplus = ~(F.col("text_key").eqNullSafe(F.col("first_text")) & F.col("doc_id").eqNullSafe(F.col("first_doc")))
    marked = rows.join(broadcast_if_small(write_and_reread(first, "near_first")), "component").select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_text"), surplus.alias("_surplus"), "n").where("_surplus OR n > 1")
    marked = write_and_reread(marked.drop("n"), "near_surplus")

    def same(found: DataFrame) -> Column:
        return (F.xxhash64(docs["text"]) == found["_text"]) & docs["doc_id"].cast("long").eqNullSafe(found["_doc"])

    left = docs.join(broadcast_if_small(marked), same(marked), "left_anti")
    repeated = marked.where("NOT _surplus")
    if repeated.isEmpty():
        return left
    # Rows that agree in doc_id and text: one of each stays.
    one = docs.join(broadcast_if_small(repeated), same(repeated)).groupBy(repeated["_doc"], repeated["_text"]).agg(F.first(F.struct(*[column(docs, c) for c in docs.columns])).alias("_row"))
    return left.unionByName(one.select("_row.*"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicates among all documents: 80% of four-word shingles in common."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=4)
