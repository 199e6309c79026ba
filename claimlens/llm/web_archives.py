"""WARC archives: written in parallel, and read back in byte ranges.

Each record is a gzip member of its own, so a reader can begin anywhere. A task
gets a range of bytes, looks for the first gzip magic number from which a WARC
header can be decoded, and reads on from member to member; it owns the records
that begin inside its range and reads past the end to finish the last one. A payload
may hold whole archive records itself, so every record begins with an id that was made
up for its file, and only members that carry it count.
Identical payloads are stored once: later copies are revisit records that point
to the first.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.storage import saved
from claimlens.operators.joins import broadcast_if_small
from claimlens.session import fresh_dir

MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1.1\r\n"
FILE_ID = b"WARC-Warcinfo-ID: "
RANGE_BYTES = 32_000_000
READ_BYTES = 1_000_000
# Payloads below this size are always stored in full.
REVISIT_BYTES = 100
ID_PREFIX = "urn:page:"
RECORD = "page_id LONG, record_type STRING, refers_to LONG, target_uri STRING, payload_bytes LONG, payload_digest STRING, payload BINARY"


def _filesystem(path: str):
    """The file system of a path or URI, and the path inside it."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def _page_name(page_id: int | None) -> str:
    return f"<{ID_PREFIX}{'' if page_id is None else page_id}>"


def file_mark(file_id: str) -> bytes:
    """How every record of a file begins."""
    return VERSION + FILE_ID + f"<urn:uuid:{file_id}>\r\n".encode()


def record_bytes(page: dict, mark: bytes = VERSION) -> bytes:
    """One page as a gzip member that begins with ``mark``. A revisit record has no payload, only its size and digest."""
    payload = page["payload"] if page["refers_to"] is None else b""
    fields = {
        "WARC-Type": "response" if page["refers_to"] is None else "revisit",
        "WARC-Record-ID": _page_name(page["page_id"]),
        "WARC-Target-URI": " ".join((page["url"] or "").split()),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "X-Payload-Length": page["size"],
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    if page["refers_to"] is not None:
        fields["WARC-Refers-To"] = _page_name(page["refers_to"])
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items()).encode()
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(mark + head + b"\r\n" + payload + b"\r\n\r\n") + packer.flush()


def first_copies(pages: DataFrame) -> DataFrame:
    """Adds ``payload``, ``size``, ``digest`` and ``refers_to`` (the page that an identical payload refers to)."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"size": F.octet_length("payload").cast("long"), "digest": F.sha2("payload", 256)}
    )
    large = F.col("size") >= REVISIT_BYTES
    copies = pages.where(large).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    copies = broadcast_if_small(saved(copies.where("n > 1").select("digest", "first")))
    refers_to = F.when(large & (F.col("page_id") != F.col("first")), F.col("first"))
    return pages.join(copies, "digest", "left").withColumn("refers_to", refers_to).drop("first")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``pages`` (``page_id``, ``url``, ``html``) as WARC files into ``folder``, one per partition.

    Returns ``path`` and ``bytes`` of each file. Only files of finished tasks are
    listed, so what a lost executor leaves half written is never read. The
    folder must be one that all executors share. A null url or html counts as
    empty. Rows come out one for one: rows without an id and repeated rows of the
    page that others refer to are stored in full, too.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _filesystem(folder)
        file_id = str(uuid.uuid4())
        name, mark = f"part-{file_id}.warc.gz", file_mark(file_id)
        files.create_dir(root, recursive=True)
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for row in range(len(batch)):
                    out.write(record_bytes({c: batch[c][row].as_py() for c in batch.schema.names}, mark))
            size = out.tell()
        yield pa.record_batch([pa.array([f"{folder}/{name}"]), pa.array([size])], ["path", "bytes"])

    return saved(first_copies(pages).mapInArrow(write, "path STRING, bytes LONG"))


def read_mark(file) -> bytes:
    """How the records of a file begin: with the id in the first one, or without any in archives of other origin."""
    file.seek(0)
    try:
        head = zlib.decompressobj(31).decompress(file.read(4096), 1000)
    except zlib.error:
        return VERSION
    first = head.removeprefix(VERSION).partition(b"\r\n")[0]
    return VERSION + first + b"\r\n" if first.startswith(FILE_ID) else VERSION


class RangeReader:
    """The records that begin in a range of bytes of one file and start with ``mark``."""

    def __init__(self, file, start: int, end: int, read_bytes: int = READ_BYTES, mark: bytes = VERSION):
        self.file, self.start, self.end, self.read_bytes, self.mark = file, start, end, read_bytes, mark
        self.file.seek(start)
        self.data, self.at = b"", start  # bytes in hand, and where the first of them stands

    def _more(self) -> bool:
        new = self.file.read(self.read_bytes)
        self.data += new
        return bool(new)

    def _skip(self, n: int) -> None:
        self.data, self.at = self.data[n:], self.at + n

    def _is_member(self, at: int) -> bool:
        """Whether a WARC header can be decoded from here; compressed bytes may hold the magic number by chance."""
        while len(self.data) - at < 4096 and self._more():
            pass
        try:
            return zlib.decompressobj(31).decompress(self.data[at : at + 4096], len(self.mark)) == self.mark
        except zlib.error:
            return False

    def _find(self) -> bool:
        """Moves to the first member that begins in the range."""
        while self.at < self.end:
            found = self.data.find(MAGIC)
            if found < 0:
                self._skip(max(len(self.data) - len(MAGIC) + 1, 0))
                if not self._more():
                    return False
            elif self.at + found >= self.end:
                return False
            elif self._is_member(found):
                self._skip(found)
                return True
            else:
                self._skip(found + 1)
        return False

    def __iter__(self) -> Iterator[bytes]:
        while self._find():
            unpacker, record = zlib.decompressobj(31), []
            while not unpacker.eof:
                if not self.data and not self._more():
                    raise ValueError(f"The record at byte {self.at} is cut off")
                record.append(unpacker.decompress(self.data))
                self._skip(len(self.data) - len(unpacker.unused_data))
            yield b"".join(record)


def parse_record(record: bytes) -> dict:
    """The fields of a decoded record; the digest and size of a stored payload are worked out anew."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[: int(fields["Content-Length"])]
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"The payload of {fields['WARC-Record-ID']} doesn't have its digest")

    def page(name: str) -> int | None:
        number = fields[name].strip("<>").removeprefix(ID_PREFIX)
        return int(number) if number else None

    return {
        "page_id": page("WARC-Record-ID"),
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To") if revisit else None,
        "target_uri": fields["WARC-Target-URI"],
        "payload_bytes": int(fields["X-Payload-Length"]) if revisit else len(payload),
        "payload_digest": digest,
        "payload": None if revisit else payload,
    }


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES, with_payload: bool = True) -> DataFrame:
    """One row per record of the WARC files in ``files`` (``path``, ``bytes``), read in ranges of ``range_bytes``."""
    start = F.explode(F.sequence(F.lit(0), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(range_bytes))).alias("start")
    ranges = files.select("path", start).repartition("path", "start")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("target_uri", pa.string()),
            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
        ])
        for batch in batches:
            for part in batch.to_pylist():
                files, path = _filesystem(part["path"])
                with files.open_input_file(path) as file:
                    rows, size = [], 0
                    for record in RangeReader(file, part["start"], part["start"] + range_bytes, mark=read_mark(file)):
                        rows.append(parse_record(record))
                        if not with_payload:
                            rows[-1]["payload"] = None
                        size += len(record) if with_payload else 100
                        if size > 8_000_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return ranges.mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to WARC files and returns what stands in them, one row per page."""
    files = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), fresh_dir(spark, "web_archives"))
    found = read_archives(files, with_payload=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
