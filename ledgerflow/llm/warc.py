"""WARC archives in seekable Zstandard bundles.

Records are gathered into frames that decompress by themselves; a seek table at
the end of a bundle gives each frame's sizes.  The index maps a record to its
bundle, frame and offset within the frame, so one record costs one frame's read.
Bundles are plain ``.warc.zst`` files that any Zstandard reader can open.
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

from ledgerflow.llm.tables import one_row_per_id, saved
from ledgerflow.workspace import load, new_run_dir

#: Uncompressed bytes after which a frame, and a bundle, is closed.
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28

# Numbers of the seekable Zstandard format: a skippable frame holds the seek table.
SKIPPABLE_FRAME = 0x184D2A5E
SEEK_TABLE = 0x8F92EAB1
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(key: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without payload if ``refers_to`` is given."""
    target = "".join(c if " " < c != "\x7f" else "%{:02X}".format(ord(c)) for c in url or f"urn:record:{key}")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:record:{key}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:record:{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class BundleWriter:
    """Writes one bundle; ``add`` gives the frame and offset of each record."""

    def __init__(self, path: str):
        files, name = _open(path)
        self.path, self.out = path, files.open_output_stream(name, compression=None)
        self.frames: list[tuple[int, int]] = []
        self.frame, self.size, self.total = [], 0, 0

    def add(self, record: bytes) -> tuple[int, int]:
        at = (len(self.frames), self.size)
        self.frame.append(record)
        self.size += len(record)
        self.total += len(record)
        if self.size >= FRAME_BYTES:
            self._end_frame()
        return at

    def _end_frame(self) -> None:
        if self.frame:
            packed = zstandard.ZstdCompressor(level=3).compress(b"".join(self.frame))
            self.out.write(packed)
            self.frames.append((len(packed), self.size))
            self.frame, self.size = [], 0

    def close(self) -> None:
        self._end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEK_TABLE)
        self.out.write(struct.pack("<II", SKIPPABLE_FRAME, len(table)) + table)
        self.out.close()


class BundleReader:
    """Reads frames and single records of a bundle by its seek table."""

    def __init__(self, path: str):
        files, name = _open(path)
        self.file = files.open_input_file(name)
        end = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if magic != SEEK_TABLE:
            raise ValueError(f"{path} has no seek table")
        table = self.file.read_at(8 * count, end - 9 - 8 * count)
        self.frames, start = [], 0
        for packed, size in struct.iter_unpack("<II", table):
            self.frames.append((start, packed, size))
            start += packed

    def frame(self, number: int) -> bytes:
        start, packed, _ = self.frames[number]
        return zstandard.ZstdDecompressor().decompressobj().decompress(self.file.read_at(packed, start))

    def record(self, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
        head, block, _ = read_record(self.frame(frame), offset)
        return head, block

    def records(self) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
        """Every record as (frame, offset, head, block)."""
        for number in range(len(self.frames)):
            data, at = self.frame(number), 0
            while at < len(data):
                head, block, end = read_record(data, at)
                yield number, at, head, block
                at = end

    def close(self) -> None:
        self.file.close()


def read_record(data: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """Head and block of the record at ``at``, and where the next one begins."""
    start = data.index(b"\r\n\r\n", at) + 4
    head = dict(line.split(": ", 1) for line in data[at : start - 4].decode().split("\r\n")[1:])
    end = start + int(head["Content-Length"])
    return head, data[start:end], end + 4


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", min_bytes: int = 0
) -> DataFrame:
    """Write one record per page into bundles in ``folder``; returns the saved index.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the
    largest id is a response and the others revisit it.  A NULL payload counts as
    empty and a NULL url is replaced by the record's name.  Pages with a NULL id are
    left out; a repeated id is written once.

    Each task attempt writes under names of its own and the index lists only those
    of attempts that succeeded, so a lost executor leaves no doubled records.
    """
    rows = one_row_per_id(pages, id_col, url_col, payload_col).select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.coalesce(payload_col, F.lit("")).alias("payload")
    )
    sums = rows.select("id", F.sha1(F.col("payload").cast("binary")).alias("digest"), F.octet_length("payload").alias("size"))
    groups = saved(
        sums.where(F.col("size") >= min_bytes).groupBy("digest", "size")
        .agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
        "warc-copies",
    )
    revisits = sums.join(groups, ["digest", "size"]).where("id != refers_to").select("id", "refers_to")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            places = []
            for key, url, payload, refers_to in zip(*(batch.column(i) for i in range(4)), strict=True):
                if bundle is None:
                    bundle = BundleWriter(f"{folder}/{uuid.uuid4().hex}.warc.zst")
                record = warc_record(key.as_py(), url.as_py(), payload.as_py().encode(), refers_to.as_py(), date)
                places.append((key.as_py(), bundle.path, *bundle.add(record), len(record)))
                if bundle.total >= BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
            if places:
                yield pa.RecordBatch.from_pylist([dict(zip(INDEX.names, p, strict=True)) for p in places], INDEX)
        if bundle:
            bundle.close()

    _make_folder(folder)
    to_write = rows.join(revisits, "id", "left").select("id", "url", "payload", "refers_to")
    return saved(to_write.mapInArrow(write, "id long, bundle string, frame long, at long, size long"), "warc-index")


INDEX = pa.schema([("id", pa.int64()), ("bundle", pa.string()), ("frame", pa.int64()), ("at", pa.int64()), ("size", pa.int64())])


def _make_folder(folder: str) -> None:
    files, name = _open(folder)
    files.create_dir(name)


def read_archives(bundles: DataFrame) -> DataFrame:
    """Every record of the bundles named in the column ``bundle``.

    Returns id, payload_bytes, payload_digest, record_type and refers_to.  The
    digest of a response is worked out anew from its payload.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                bundle, rows = BundleReader(path), []
                for _, _, head, block in bundle.records():
                    http, _, payload = block.partition(b"\r\n\r\n")
                    kind = head["WARC-Type"]
                    digest = payload_digest(payload) if kind == "response" else head["WARC-Payload-Digest"].removeprefix("sha1:")
                    refers_to = head.get("WARC-Refers-To")
                    rows.append((_key(head["WARC-Record-ID"]), int(http.rsplit(b": ", 1)[1]), digest, kind, _key(refers_to) if refers_to else None))
                bundle.close()
                yield pa.RecordBatch.from_pylist([dict(zip(RECORDS.names, r, strict=True)) for r in rows], RECORDS)

    # Few short rows, but much to read: Spark would put them all into one task.
    return bundles.select("bundle").repartition(max(1, bundles.count())).mapInArrow(
        read, "id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )


RECORDS = pa.schema([
    ("id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
])


def _key(record_id: str) -> int:
    return int(record_id.strip("<>").rpartition(":")[2])


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC bundles, read the bundles back and report each record."""
    folder = new_run_dir(spark, "warc")
    index = write_archives(load(spark, data_dir, "pages"), folder)
    bundles = index.select("bundle").distinct()
    return read_archives(bundles).withColumnRenamed("id", "page_id")
