"""Writing and reading Zstandard-compressed web archives (``.warc.zst``) with Spark.

Each record is one Zstandard frame. A dictionary trained on the archive's own first pages stands in
a skippable frame at its head; a reader loads it from there and can then decode any record alone.

Archives are written through Spark's text writer, so they can go to any store Spark can write to
and a failed task leaves no half archive. That writer ends every value with a separator; here it is
an empty skippable frame, which every Zstandard reader passes over.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FRAME = 0xFD2FB528
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
DICTIONARY = 0x184D2A5D
EMPTY_FRAME = struct.pack("<II", SKIPPABLE[0], 0).decode()
#: Pages that an archive's dictionary is trained on, and its size.
DICTIONARY_PAGES = 200
DICTIONARY_BYTES = 32 << 10
#: Parts into which the copies of one page are dealt while looking up what they repeat.
SHARES = 16
READ = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload binary, payload_bytes bigint, payload_sha1 string, fault string"
)


def warc_record(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One response record, or a revisit record without payload if it refers to another one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(uri or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to:
        fields["WARC-Refers-To"] = f"<{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return first, {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_record(data: bytes) -> tuple:
    """The values of ``READ`` for one record. ``fault`` says what is wrong with it, if anything."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, fields = _fields(head)
    length, kind = fields.get("content-length", ""), fields.get("warc-type")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    size = _fields(http)[1].get("content-length", "")
    fault = None
    if not version.startswith("WARC/1."):
        fault = "no WARC header"
    elif missing := [name for name in ("warc-record-id", "warc-date", "warc-type") if name not in fields]:
        fault = f"no {missing[0]}"
    elif not length.isdigit() or int(length) != len(rest) - 4 or rest[-4:] != b"\r\n\r\n":
        fault = "wrong record length"
    elif kind == "response" and size.isdigit() and int(size) != len(payload):
        fault = "wrong payload length"
    elif kind == "response" and digest and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        fault = "wrong payload digest"
    sha1 = base64.b32decode(digest).hex() if digest and fault is None else None
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    return (
        bare("warc-record-id"), kind, fields.get("warc-target-uri"), bare("warc-refers-to"),
        None if kind == "revisit" else payload, int(size) if size.isdigit() else len(payload), sha1, fault,
    )


def _frame_end(data: memoryview, start: int) -> int:
    """End of the Zstandard frame at ``start``, found by its block headers."""
    at = start + zstandard.frame_header_size(data[start : start + 18])
    while True:
        header = int.from_bytes(data[at : at + 3], "little")
        at += 3 + (1 if header >> 1 & 3 == 1 else header >> 3)
        if at > len(data):
            raise ValueError("archive ends within a frame")
        if header & 1:
            return at + 4 * (data[start + 4] >> 2 & 1)


def records(archive: bytes) -> Iterator[tuple[bytes, str | None]]:
    """The decoded records of an archive, one frame at a time, each with what is wrong with its frame.

    Behind a frame that cannot be decoded reading goes on; where the end of a frame cannot be told,
    the rest of the archive counts as one damaged record.
    """
    data, at, reader = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(data):
        try:
            magic, size = struct.unpack_from("<II", data, at)
            end = at + 8 + size if magic in SKIPPABLE else _frame_end(data, at)
        except (ValueError, struct.error, zstandard.ZstdError):
            yield b"", f"no whole frame at byte {at}"
            return
        try:
            if magic == FRAME:
                yield reader.decompressobj().decompress(data[at:end]), None
            elif at == 0 and magic == DICTIONARY:
                content = bytes(data[8:end])
                if content[:4] == FRAME.to_bytes(4, "little"):
                    content = reader.decompressobj().decompress(content)
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
        except zstandard.ZstdError:
            yield b"", f"damaged frame at byte {at}"
        at = end


def _dictionary(pages: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pages, k=256, d=8)
    except zstandard.ZstdError:  # too few or too small pages
        return None


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (``record_id``, ``uri``, ``payload``, ``payload_sha1``, ``refers_to``) to a new folder.

    Each partition of ``pages`` becomes one archive.
    """

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        trained = _dictionary([page for page in first.column("payload").slice(0, DICTIONARY_PAGES).to_pylist() if page])
        writer = zstandard.ZstdCompressor(dict_data=trained)
        if trained:
            content = trained.as_bytes()
            yield pa.record_batch([pa.array([struct.pack("<II", DICTIONARY, len(content)) + content])], names=["frame"])
        for batch in chain([first], batches):
            rows = zip(*(batch.column(name).to_pylist() for name in ("record_id", "uri", "payload", "payload_sha1", "refers_to")))
            yield pa.record_batch([pa.array([writer.compress(warc_record(*row, date)) for row in rows], pa.binary())], names=["frame"])

    packed = pages.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string"))
    packed.write.option("lineSep", EMPTY_FRAME).text(folder)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``, with the columns of ``READ``.

    ``payload_bytes`` and ``payload_sha1`` of a revisit are those of the page it repeats; its
    ``payload`` is NULL. A damaged record becomes a row that names its ``fault``.
    """
    schema = pa.schema([
        (name, {"binary": pa.binary(), "bigint": pa.int64()}.get(kind, pa.string())) for name, kind in map(str.split, READ.split(", "))
    ])

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in chain.from_iterable(batch.column(0) for batch in batches):
            rows, size = [], 0
            for data, damage in records(archive.as_py()):
                rows.append((*[None] * 7, damage) if damage else read_record(data))
                size += len(data)
                if size > 4 << 20:
                    yield pa.record_batch(list(zip(*rows)), schema=schema)
                    rows, size = [], 0
            if rows:
                yield pa.record_batch(list(zip(*rows)), schema=schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parsed, READ)


def archive_pages(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_bytes: int = 1000
) -> DataFrame:
    """Archive every row of ``pages`` in a new folder and return the records read back from there.

    Of equal payloads of at least ``least_bytes`` bytes, the one with the largest id is stored and
    the others refer to it. A NULL payload counts as empty; rows that repeat an id are all written.
    Record ids are ``urn:page:`` and the row's id; rows without an id are stored in full.

    Which pages are copies is decided from ids and digests alone. Pages then meet those decisions
    by their own id, so they move once at most, and however many copies a page has, they stay
    apart. Spark sizes the partitions of that join, and with them the archives.
    """
    named = pages.select(
        F.col(id_col).alias("id"),
        F.col(url_col).alias("uri"),
        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("payload_sha1", F.sha1("payload"))
    large = named.where((F.octet_length("payload") >= least_bytes) & F.col("id").isNotNull())
    digests = large.select("id", "payload_sha1", F.pmod(F.xxhash64("id"), F.lit(SHARES)).alias("share")).checkpoint()
    stored = digests.groupBy("payload_sha1").agg(F.max("id").alias("stored"), F.min("id").alias("first")).where("first != stored")
    dealt = stored.select("payload_sha1", "stored", F.explode(F.array(*map(F.lit, range(SHARES)))).alias("share"))
    copies = digests.join(dealt, ["payload_sha1", "share"]).where("id != stored").select("id", "payload_sha1", "stored").distinct()
    urn = lambda column: F.concat(F.lit("urn:page:"), F.col(column).cast("string"))
    rows = named.join(copies, ["id", "payload_sha1"], "left").select(
        F.coalesce(urn("id"), F.lit("urn:page:")).alias("record_id"),
        "uri", "payload", "payload_sha1", urn("stored").alias("refers_to"),
    )
    write_archives(rows, folder)
    return read_archives(pages.sparkSession, folder)
