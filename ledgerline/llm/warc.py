"""Web archives (WARC) in seekable Zstandard bundles.

Records are grouped into frames that are compressed on their own; a seek table
at the end of each bundle lists the frames. An index maps each record to its
bundle, its frame and its place in the frame, so one page can be read from a
bundle of any size by decompressing a single frame.

A page whose payload another page has too is stored once: the page with the
smallest id is the response, the others are revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.frames import broadcast_if_small
from ledgerline.session import new_run_dir, write_and_reread
from ledgerline.sources.tables import read_table

# Text of a frame and of a bundle before compression, at which the next one begins.
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 30

# Constants of the seekable format: a skippable frame holds the table, a footer ends it.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
INDEX_SCHEMA = "page_id long, bundle string, frame int, frame_start long, frame_bytes long, offset long, length long"
RECORD_SCHEMA = "page_id long, record_type string, payload binary, payload_digest string, refers_to long"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit of page ``refers_to`` without."""
    block = HTTP_HEAD + (payload if refers_to is None else b"")
    # Line ends in an address would start a new header.
    address = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or f"urn:page:{page_id}")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}", f"WARC-Target-URI: {address}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_record(record: bytes) -> dict:
    """The fields of a record that ``write_record`` made."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    number = lambda name: None if fields.get(name, "None>").endswith("None>") else int(fields[name].strip("<>").rpartition(":")[2])
    return {"page_id": number("WARC-Record-ID"), "record_type": fields["WARC-Type"], "payload": payload, "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "refers_to": number("WARC-Refers-To")}


# Stores whose addresses Spark and the file library here write differently.
STORE_NAMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


def file_address(path: str) -> str:
    """``path``, an address as Spark takes it, for the file library; dbfs:/ is a folder that all machines of its clusters mount."""
    scheme, colon, rest = path.partition(":")
    if colon and scheme == "dbfs":
        return "/dbfs/" + rest.lstrip("/")
    return STORE_NAMES.get(scheme, scheme) + colon + rest


class _Bundle:
    """A bundle being written."""

    def __init__(self, folder: str) -> None:
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        store, name = fs.FileSystem.from_uri(file_address(self.path))
        store.create_dir(name.rpartition("/")[0], recursive=True)
        # The name would make the stream compress once more.
        self.file, self.zstd = store.open_output_stream(name, compression=None), zstandard.ZstdCompressor(level=3)
        self.frames, self.start, self.total = [], 0, 0
        self.buffer, self.places = bytearray(), []

    def add(self, page_id: int | None, record: bytes) -> None:
        self.places.append((page_id, len(self.buffer), len(record)))
        self.buffer += record
        self.total += len(record)

    def end_frame(self) -> pa.RecordBatch:
        """Write the open frame; return its part of the index."""
        data = self.zstd.compress(bytes(self.buffer))
        self.file.write(data)
        same = (self.path, len(self.frames), self.start, len(data))
        rows = [(page_id, *same, offset, length) for page_id, offset, length in self.places]
        self.frames.append((len(data), len(self.buffer)))
        self.start += len(data)
        self.buffer, self.places = bytearray(), []
        names = ["page_id", "bundle", "frame", "frame_start", "frame_bytes", "offset", "length"]
        types = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MAGIC)
        self.file.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.file.close()


def read_seek_table(path: str) -> list[tuple[int, int]]:
    """Compressed and plain size of every frame of a bundle, from its end."""
    store, name = fs.FileSystem.from_uri(file_address(path))
    with store.open_input_file(name) as file:
        size = file.size()
        frames, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        table = file.read_at(8 * frames, size - 9 - 8 * frames)
    return list(struct.iter_unpack("<II", table))


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as bundles under ``folder``; return the index of all records.

    ``folder`` is an address that every executor can reach. A task that runs again
    writes new bundles, and only those of the run that counted are in the index. A
    NULL page is an empty payload. An empty table writes nothing.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), F.sha1(payload).alias("_digest"))
    copies = hashed.groupBy("_digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = hashed.join(broadcast_if_small(write_and_reread(copies, "repeated_payloads")), "_digest", "left")
    rows = rows.select("page_id", "url", "payload", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                page_id, url, payload, refers_to = (x.as_py() for x in row)
                bundle = bundle or _Bundle(folder)
                bundle.add(page_id, write_record(page_id, url, payload, refers_to, date))
                if len(bundle.buffer) >= FRAME_BYTES:
                    yield bundle.end_frame()
                if bundle.total >= BUNDLE_BYTES:
                    if bundle.places:
                        yield bundle.end_frame()
                    bundle.close()
                    bundle = None
        if bundle:
            if bundle.places:
                yield bundle.end_frame()
            bundle.close()

    return write_and_reread(rows.mapInArrow(write, INDEX_SCHEMA), "archive_index")


def read_archive(index: DataFrame, payloads: bool = True) -> DataFrame:
    """The records that ``index`` lists, read from their bundles.

    Returns page_id, record_type, payload, payload_digest and refers_to. Without
    ``payloads`` the payload is replaced by its length, ``payload_bytes``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain, at, zstd = b"", None, zstandard.ZstdDecompressor()
        for batch in batches:
            records = []
            for row in batch.to_pylist():
                if at != (row["bundle"], row["frame"]):
                    store, name = fs.FileSystem.from_uri(file_address(row["bundle"]))
                    with store.open_input_file(name) as file:
                        plain = zstd.decompress(file.read_at(row["frame_bytes"], row["frame_start"]))
                    at = (row["bundle"], row["frame"])
                record = read_record(plain[row["offset"] : row["offset"] + row["length"]])
                if not payloads:
                    record["payload_bytes"] = len(record.pop("payload"))
                records.append(record)
                if payloads and sum(len(r["payload"]) for r in records[-64:]) > FRAME_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records = []
            if records:
                yield pa.RecordBatch.from_pylist(records, schema)

    size = pa.field("payload", pa.binary()) if payloads else pa.field("payload_bytes", pa.int64())
    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), size, ("payload_digest", pa.string()), ("refers_to", pa.int64())])
    declared = RECORD_SCHEMA if payloads else RECORD_SCHEMA.replace("payload binary", "payload_bytes long")
    # Records of a frame go to one task, which decompresses it once.
    return index.repartition("bundle", "frame").sortWithinPartitions("bundle", "frame", "offset").mapInArrow(read, declared)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archive back, and return what it holds of each page."""
    index = write_archive(read_table(spark, tables_dir, "pages"), new_run_dir(spark, "web_archive"))
    records = write_and_reread(read_archive(index, payloads=False), "archived_pages")
    # A revisit has no payload of its own; its length is that of the response.
    referred = records.where("record_type = 'revisit'").select(F.col("refers_to").alias("id")).distinct()
    lengths = write_and_reread(records.where("record_type = 'response'").select(F.col("page_id").alias("id"), F.col("payload_bytes").alias("full_bytes")).join(referred, "id"), "repeated_lengths")
    whole = records.join(broadcast_if_small(lengths), F.col("refers_to") == F.col("id"), "left")
    return whole.select("page_id", F.coalesce("full_bytes", "payload_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
