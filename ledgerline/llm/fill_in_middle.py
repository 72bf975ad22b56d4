"""Training texts for filling in the middle.

A text is cut at two random places into prefix, middle and suffix, and the
middle moves to the end, so that a model learns to write what stands between.
Cuts fall between units only: a run of letters, or any other character.

Places are found eight bytes at a time. The text is read as 64-bit words, and
arithmetic on whole words marks the last byte of every unit. Counting the marks
of each word leads to the word that holds a given unit, where the mark is then
picked out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.frames import column
from ledgerline.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Of 100 texts, how many are cut, and how many of these begin with their suffix.
CUT_SHARE, SUFFIX_FIRST_SHARE = 90, 20

ADDED = T.StructType(
    [
        T.StructField("n_units", T.LongType()),
        T.StructField("form", T.StringType()),
        T.StructField("prefix_chars", T.LongType()),
        T.StructField("middle_chars", T.LongType()),
        T.StructField("output", T.StringType()),
    ]
)


def _bytes(value: int) -> np.uint64:
    """A word with ``value`` in each of its eight bytes."""
    return np.uint64(value * 0x0101010101010101)


HIGH, LOW7, CASE = _bytes(0x80), _bytes(0x7F), _bytes(0x20)
# Added to a byte below 128, these set its high bit from 'a' on, and beyond 'z'.
FROM_A, BEYOND_Z = _bytes(0x80 - ord("a")), _bytes(0x80 - ord("z") - 1)


def unit_ends(utf8: bytes) -> np.ndarray:
    """The text as 64-bit words in which the high bit marks each byte that ends a unit."""
    # At least one zero byte follows the text, so its last unit ends there.
    words = np.frombuffer(utf8.ljust(len(utf8) // 8 * 8 + 8, b"\0"), "<u8")
    folded = words & LOW7 | CASE
    letters = (folded + FROM_A) & ~(folded + BEYOND_Z) & ~words & HIGH
    inner = words & ~(words << np.uint64(1)) & HIGH

    def next_byte(marks: np.ndarray) -> np.ndarray:
        following = np.append(marks[1:], np.uint64(0))
        return marks >> np.uint64(8) | following << np.uint64(56)

    ends = HIGH & ~next_byte(inner) & ~(letters & next_byte(letters))
    ends[-1] &= np.uint64((1 << 8 * (len(utf8) % 8)) - 1)
    return ends


class Units:
    """The units of one text, for finding where the first so many of them end."""

    def __init__(self, utf8: bytes):
        self.ends = unit_ends(utf8)
        self.upto = np.cumsum(np.bitwise_count(self.ends), dtype=np.int64)
        self.count = int(self.upto[-1])

    def end_of(self, units: int) -> int:
        """The number of bytes that the first ``units`` units take."""
        if units == 0:
            return 0
        at = int(np.searchsorted(self.upto, units))
        word = int(self.ends[at])
        for _ in range(units - (int(self.upto[at - 1]) if at else 0) - 1):
            word &= word - 1
        return at * 8 + (word & -word).bit_length() // 8


def rearranged(text: str, draws: list[int]) -> tuple[int, str, int | None, int | None, str]:
    """(units, form, prefix and middle length in characters, output) of one text, by four random numbers."""
    utf8 = text.encode()
    units = Units(utf8)
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= CUT_SHARE:
        return units.count, "plain", None, None, text
    first, second = (units.end_of(k) for k in sorted(draw % (units.count + 1) for draw in draws[:2]))
    prefix, middle, suffix = (part.decode() for part in (utf8[:first], utf8[first:second], utf8[second:]))
    if draws[3] % 100 < SUFFIX_FIRST_SHARE:
        return units.count, "spm", len(prefix), len(middle), SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    return units.count, "psm", len(prefix), len(middle), PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle


def draws_of(doc_id: int | None, seed: int) -> list[int]:
    """Four random 32-bit numbers that a document always gets again."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """(doc_id, n_units, form, prefix_chars, middle_chars, output) of every row of ``docs``.

    ``form`` tells the order of ``output``: 'psm' for prefix, suffix, middle;
    'spm' for suffix, prefix, middle; 'plain' for a text left as it is. Those are
    one in ten, empty and NULL texts (output: empty), and texts that hold one of
    the marks already. Rows without a doc_id all draw the same numbers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Slices keep what is built at a time small, however long the texts are.
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = part["doc_id"].to_pylist()
                rows = [rearranged(text or "", draws_of(i, seed)) for i, text in zip(ids, part["text"].to_pylist())]
                types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], ["doc_id", *ADDED.names])

    rows = docs.select(column(docs, "doc_id").cast("long").alias("doc_id"), column(docs, "text").alias("text"))
    return rows.mapInArrow(cut, T.StructType([T.StructField("doc_id", T.LongType()), *ADDED.fields]))


def restored(output: Column, form: Column) -> Column:
    """The original text of an output."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return F.when(form == "psm", F.concat(part[1], part[3], part[2])).when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output)


def fill_in_middle_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is rearranged, with hashes of the output and of the text restored from it."""
    found = fill_in_middle(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
