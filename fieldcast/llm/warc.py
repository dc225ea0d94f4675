"""WARC archives compressed with Zstandard and a dictionary of their own.

An archive begins with a skippable frame that holds the dictionary; each record is a frame of
its own, so a reader needs memory for one record only. Pages whose payload equals another's
are written as revisit records that refer to it."""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcast.llm.batches import open_storage, read_table, utf8
from fieldcast.llm.token_store import train_dictionary
from fieldcast.session import fresh_path

#: Magic number of the skippable frame with the dictionary, as in the WARC-Zstandard format.
DICTIONARY_MAGIC = 0x184D2A5D

#: Pages from which the dictionary is trained.
SAMPLE_PAGES = 500

#: An archive is closed when it has grown to this many bytes.
ARCHIVE_BYTES = 1 << 30

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:page:{}>"


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 of the payload's SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record: a resource-like response, or a revisit without the payload."""
    block = b"" if refers_to is not None else payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": RECORD_ID.format(page_id),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Payload-Length": len(payload),
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": RECORD_ID.format(refers_to), "WARC-Profile": REVISIT_PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers by lower-case name, and the block, of one decoded record.

    Raises ValueError where version line, headers, length or a response's digest are wrong."""
    head, divider, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    if not divider or version not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError(f"not a WARC record: {record[:40]!r}")
    headers = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError(f"not a header: {line[:80]!r}")
        headers[name.strip().lower()] = value.strip()
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    if missing:
        raise ValueError(f"record without {', '.join(sorted(missing))}")
    length = int(headers["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{headers['warc-record-id']}: the block has not the {length} bytes that its header says")
    block = rest[:length]
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    if headers["warc-type"] == "response" and digest and digest != payload_digest(block):
        raise ValueError(f"{headers['warc-record-id']}: the payload differs from its digest")
    return headers, block


def read_archive(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of an archive, decoded one at a time."""
    import zstandard

    head = stream.read(8)
    if len(head) < 8 or struct.unpack("<I", head[:4])[0] != DICTIONARY_MAGIC:
        raise ValueError("the archive doesn't begin with a dictionary frame")
    size = struct.unpack("<I", head[4:])[0]
    dictionary = stream.read(size)
    if len(dictionary) != size:
        raise ValueError("the dictionary frame is cut off")
    if dictionary[:4] == b"\x28\xb5\x2f\xfd":  # itself a compressed frame
        dictionary = zstandard.ZstdDecompressor().decompress(dictionary, max_output_size=64 << 20)
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    rest = b""
    while rest or (rest := stream.read(1 << 20)):
        frame, record = decompressor.decompressobj(), io.BytesIO()
        while True:
            record.write(frame.decompress(rest))
            if frame.eof:
                rest = frame.unused_data
                break
            if not (rest := stream.read(1 << 20)):
                raise ValueError("the last record is cut off")
        yield parse_record(record.getvalue())


def with_originals(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``payload`` and ``refers_to``: of pages with equal payloads of at
    least ``least_bytes`` bytes, the largest page_id that the others refer to."""
    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), utf8("html").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    repeated = (rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
                .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    other = F.when(F.col("original") != F.col("page_id"), F.col("original"))
    return rows.join(repeated, "digest", "left").select("page_id", "url", "payload", other.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record for each page and return the paths of the archives.

    A null html is an empty payload, a null url an empty one. Only page_id, url and html are
    read. Rows that repeat a page_id and its payload are each written as a response, as no
    page revisits itself. Tasks write under new names, and only archives of tasks that
    succeeded are returned."""
    sample = pages.select(F.substring(utf8("html"), 1, 1 << 16)).limit(SAMPLE_PAGES)  # for the dictionary alone
    dictionary = train_dictionary([record_bytes(0, "", bytes(html), None) for html, in sample.collect()])
    fs, root = open_storage(folder)
    fs.create_dir(root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        out, f, written, names = open_storage(folder)[0], None, 0, []
        for batch in batches:
            for row in batch.to_pylist():
                if f is None:
                    names.append(f"{uuid.uuid4().hex}.warc.zst")
                    f = out.open_output_stream(f"{root}/{names[-1]}", compression=None)
                    written = f.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
                frame = compressor.compress(record_bytes(**row))
                f.write(frame)
                written += len(frame)
                if written >= ARCHIVE_BYTES:
                    f.close()
                    f = None
        if f:
            f.close()
        yield pa.RecordBatch.from_pydict({"path": pa.array([f"{folder}/{n}" for n in names], pa.string())})

    with_originals(pages, least_bytes).mapInArrow(write, "path string").write.parquet(f"{folder}/archives")
    return pages.sparkSession.read.parquet(f"{folder}/archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives at the paths in column ``path``, an archive being the work
    of one task: ``record_type``, ``record_id``, ``refers_to``, ``payload_digest``,
    ``payload_bytes`` and ``block``, null for a revisit. A damaged archive raises an error."""
    schema = ("record_type string, record_id string, refers_to string, payload_digest string, payload_bytes bigint, "
              "block binary")
    names = [c.split()[0] for c in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.string()] * 4 + [pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            for path in batch.column("path").to_pylist():
                fs, name = open_storage(path)
                rows, size = [], 0
                with fs.open_input_stream(name, compression=None) as stream:
                    for headers, block in read_archive(stream):
                        revisit = headers["warc-type"] == "revisit"
                        rows.append((headers["warc-type"], headers["warc-record-id"], headers.get("warc-refers-to"),
                                     headers.get("warc-payload-digest", "").removeprefix("sha1:") or payload_digest(block),
                                     int(headers.get("warc-payload-length", len(block))), None if revisit else block))
                        size += len(block)
                        if size > 8 << 20 or len(rows) >= 5000:
                            yield batch_of(rows)
                            rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    # The list of paths is tiny; without a number of its own, adaptive execution would merge it into one task.
    return archives.repartitionByRange(max(1, archives.count()), "path").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives and read them back: each page's payload and kind of record."""
    archives = write_archives(read_table(spark, data_dir, "pages"), fresh_path(spark, "warc"))
    number = lambda c: F.regexp_extract(c, r"(-?\d+)", 1).cast("bigint")
    return read_archives(archives).select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                                          "record_type", number("refers_to").alias("refers_to"))
