"""WARC archives packed in ZIP files, read by byte ranges."""

from __future__ import annotations

import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_output_dir
from ..sources.store import materialize

RECORDS = "archive/data.warc.gz"
INDEX = "indexes/index.cdxj"
#: Compressed size at which a writer starts the next archive.
ARCHIVE_BYTES = 256 << 20
#: Compressed records that one read covers.
RANGE_BYTES = 4 << 20
#: Payloads under this size are never replaced by a revisit record.
REVISIT_BYTES = 100


def mark_revisits(pages: DataFrame, id_col: str, payload_col: str) -> DataFrame:
    """Adds ``digest`` (SHA-256) and ``refers_to``: for repeats of a payload
    of REVISIT_BYTES or more the smallest id that has it, else null.

    Only ids and digests are grouped and joined; equal payloads collapse in
    each map task."""
    marked = pages.withColumn("digest", F.sha2(F.col(payload_col), 256))
    ids = marked.filter(F.octet_length(payload_col) >= REVISIT_BYTES).select(F.col(id_col).alias("_id"), "digest")
    first = ids.groupBy("digest").agg(F.min("_id").alias("refers_to"), F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n")
    repeats = ids.join(first, "digest").filter("_id <> refers_to").select("_id", F.col("digest").alias("_digest"), "refers_to").distinct()
    # An id may be repeated with other payloads, so the digest has to fit too.
    return marked.join(repeats, (F.col(id_col) == F.col("_id")) & (F.col("digest") == F.col("_digest")), "left").drop("_id", "_digest")


def warc_record(page_id, url: str | None, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One record. A revisit keeps the HTTP header, with the payload's length, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Date: {date}"]
    head += [f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Payload-Digest: sha256:{digest}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes (page_id, url, payload, digest, refers_to) rows as ZIP files
    under ``folder`` and returns their paths.

    Each task streams its rows into archives of bounded size under names of
    its own. The list of archives is written once all tasks are done and names
    those of the successful attempts only, so a task that is run again does no
    harm. ``folder`` is an address that all executors reach."""

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        rows = (row for batch in batches for row in zip(*batch.columns))
        row = next(rows, None)
        while row is not None:
            name = f"{uuid.uuid4().hex}.wacz"
            index, size = [], 0
            with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
                with archive.open(RECORDS, "w", force_zip64=True) as member:
                    while row is not None and size < ARCHIVE_BYTES:
                        page_id, url, payload, digest, refers_to = (value.as_py() for value in row)
                        packer = zlib.compressobj(wbits=31)
                        packed = packer.compress(warc_record(page_id, url, payload, digest, refers_to, date)) + packer.flush()
                        member.write(packed)
                        index.append(json.dumps({"offset": size, "length": len(packed), "id": page_id}))
                        size += len(packed)
                        row = next(rows, None)
                archive.writestr(INDEX, "\n".join(index))
            yield pa.record_batch([pa.array([f"{folder}/{name}"])], ["archive"])

    ordered = pages.select("page_id", "url", F.col("payload").cast("binary"), "digest", "refers_to")
    return materialize(ordered.mapInArrow(written, "archive string"), "archives")


def stored_members(file) -> dict[str, tuple[int, int]]:
    """Start and length of each member's bytes in an open ZIP file.

    Reads the end record, the ZIP64 records if a value needs them, and the
    central directory. Members must be stored without compression, since
    only then can ranges of them be read."""
    size = file.size()
    tail_at = max(0, size - 65_535 - 22 - 20)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        (at,) = struct.unpack_from("<Q", tail, end - 12)
        count, length, start = struct.unpack("<QQQ", file.read_at(24, at + 32))
    directory = file.read_at(length, start)
    members, at = {}, 0
    for _ in range(count):
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, full, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        (header,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + name_size].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, width = struct.unpack_from("<HH", extra)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{width // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + width :]
        if method != zipfile.ZIP_STORED:
            raise ValueError(f"{name} is compressed, so its records can't be read by range")
        # The local header has name and extra fields of its own lengths.
        own = struct.unpack("<HH", file.read_at(4, header + 26))
        members[name] = (header + 30 + sum(own), packed)
        at += 46 + name_size + extra_size + note_size
    return members


def read_record(packed: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC header, HTTP header and payload of one compressed record."""
    head, _, rest = zlib.decompress(packed, wbits=31).partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    return fields, _fields(http), payload


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in lines}


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of ZIP-packed archives (column ``archive``): (record_id,
    url, record_type, refers_to, payload_digest, payload_bytes, payload).

    The directories and the index of each archive give byte ranges of some
    records each. The ranges are dealt over all tasks, which read just those
    bytes; no archive is unpacked. For revisits, payload is null and
    payload_bytes that of the full payload."""

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                store, path = fs.FileSystem.from_uri(archive)
                with store.open_input_file(path) as file:
                    members = stored_members(file)
                    base, (at, length) = members[RECORDS][0], members[INDEX]
                    ranges: list[tuple[int, list[int]]] = []
                    for line in file.read_at(length, at).splitlines():
                        entry = json.loads(line)
                        if not ranges or sum(ranges[-1][1]) >= RANGE_BYTES or len(ranges[-1][1]) >= 1000:
                            ranges.append((base + entry["offset"], []))
                        ranges[-1][1].append(entry["length"])
                if ranges:
                    yield pa.record_batch([pa.array([archive] * len(ranges)), *map(pa.array, zip(*ranges))], ["archive", "start", "lengths"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, start, lengths in zip(*(c.to_pylist() for c in batch.columns)):
                store, path = fs.FileSystem.from_uri(archive)
                with store.open_input_file(path) as file:
                    packed = memoryview(file.read_at(sum(lengths), start))
                rows = []
                for length in lengths:
                    warc, http, payload = read_record(packed[:length])
                    packed = packed[length:]
                    revisit = warc["warc-type"] == "revisit"
                    rows.append((
                        _page(warc["warc-record-id"]), warc.get("warc-target-uri"), warc["warc-type"], _page(warc.get("warc-refers-to")),
                        warc["warc-payload-digest"].partition(":")[2], int(http["content-length"]), None if revisit else payload,
                    ))
                kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names)

    names = ["record_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
    ranges = archives.select("archive").mapInArrow(located, "archive string, start bigint, lengths array<bigint>")
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(tasks).mapInArrow(
        read, "record_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"
    )


def _page(urn: str | None) -> str | None:
    return urn[len("<urn:page:") : -1] or None if urn else None


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Packs (page_id, url, html) rows into archives and returns their paths.

    Of pages with equal html of REVISIT_BYTES or more, the one with the
    smallest page_id is stored whole and the others refer to it. Null html is
    an empty payload, null urls and ids are left out of the record, repeated
    rows get a record each; an empty table gives no archive. ``folder``
    defaults to a new one in the session's shared work folder."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    return write_archives(mark_revisits(rows, "page_id", "payload"), folder or new_output_dir(pages.sparkSession, "warc"))


def archive_and_read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to archives and reads them back: (page_id,
    payload_bytes, payload_digest, record_type, refers_to). The digests of
    stored payloads are computed from the bytes read."""
    records = read_archives(archive_pages(spark.read.parquet(f"{data_dir}/pages.parquet")))
    return records.select(
        F.col("record_id").cast("bigint").alias("page_id"), "payload_bytes",
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type", F.col("refers_to").cast("bigint").alias("refers_to"),
    )
