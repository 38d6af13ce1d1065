"""WARC archives whose records are compressed one by one against a shared Zstandard dictionary.

An archive is a series of Zstandard frames.  The first is a skippable frame that
holds the dictionary; each record follows in a frame of its own, so a reader can
start at any record.  A page whose payload is archived elsewhere is written as a
``revisit`` record that refers to the page that keeps the payload.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.batches import map_rows
from storepulse.session import shared_dir

DICTIONARY_MAGIC = 0x184D2A5D
# An empty skippable frame.  Spark's text writer puts it after each record; readers skip it.
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
ARCHIVE_FRAMES = 100_000  # frames of an archive at most, its dictionary included
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
                 "payload_bytes long, payload binary")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def train_dictionary(pages: DataFrame, sample_records: int = 1000, sample_bytes: int = 16_384,
                     dictionary_bytes: int = 65_536) -> bytes:
    """A dictionary from a random sample of the payloads that are to be archived.

    At most ``sample_records`` payloads and ``sample_bytes`` of each reach the
    driver, whatever the size of the table.  Too little text gives no dictionary.
    """
    total = pages.count()
    if not total:
        return b""
    sample = (pages.sample(min(1.0, 2.0 * sample_records / total), seed=7)
              .select(F.substring(F.col("payload"), 1, sample_bytes).alias("payload")).limit(sample_records))
    texts = [bytes(r.payload) for r in sample.collect() if r.payload]
    try:
        return zstandard.train_dictionary(min(dictionary_bytes, sum(map(len, texts)) // 4), texts).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _record(page_id, url, payload, refers_to, captured_at) -> bytes:
    payload = payload or b""
    target = (url or f"urn:page:{page_id}").replace("\r", "%0D").replace("\n", "%0A")
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload))
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", "WARC-Type: " + ("response" if refers_to is None else "revisit"),
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {captured_at}",
            f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode("utf-8") + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, captured_at: str = "1970-01-01T00:00:00Z",
                   level: int = 3, archive_bytes: int = 1 << 30) -> None:
    """Archive ``pages`` (page_id, url, html) as compressed WARC files, at least one for each Spark partition.

    An archive ends with the record that brings it to ``archive_bytes``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one
    with the largest page_id keeps the payload and the others become revisits.  A
    null html is an empty payload.  If a page_id occurs twice, both rows are
    archived alike.  Pages without an id only become revisits of one that has an id.
    """
    shared_dir(pages.sparkSession)
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    # Repeated payloads only.  The checkpoint lets Spark split a payload that a large share of the pages has.
    keepers = (pages.where(F.octet_length("payload") >= min_revisit_bytes)
               .groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count(F.lit(1)).alias("copies"))
               .where("copies > 1").drop("copies").checkpoint())
    roles = (pages.join(keepers, "digest", "left")
             .withColumn("refers_to", F.expr("if(page_id <=> keeper, null, keeper)"))
             .select("page_id", "url", "payload", "refers_to"))
    dictionary = train_dictionary(pages)

    def compress(batches):
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=level, dict_data=shared)
        first = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary
        frames, size = 0, 0  # in the present archive
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                out = []
                for row in zip(*(c.to_pylist() for c in batch.slice(start, 1000).columns)):
                    if size >= archive_bytes:
                        # Spark begins a new file after a number of frames: empty ones make it up.
                        out += [b""] * (ARCHIVE_FRAMES - frames)
                        frames = 0
                    if frames in (0, ARCHIVE_FRAMES):
                        out.append(first)
                        frames, size = 1, len(first)
                    out.append(compressor.compress(_record(*row, captured_at)))
                    frames, size = frames + 1, size + len(out[-1])
                yield pa.RecordBatch.from_pydict({"frame": pa.array(out, pa.binary())})

    frames = roles.mapInArrow(compress, "frame binary")
    # The text writer copies the bytes of each value as they are, to any file system that Spark knows.
    frames.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).option("maxRecordsPerFile", ARCHIVE_FRAMES).text(folder)


def _records(content: bytes):
    """Decompress one archive as a stream and take its records apart; an empty file has none."""
    magic, length = struct.unpack_from("<II", content) if content else (0, 0)
    dictionary = content[8:8 + length] if magic == DICTIONARY_MAGIC else b""
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=shared).stream_reader(
        content, read_across_frames=True), 1 << 16)

    def fields() -> dict:
        out = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8").partition(":")
            out[name.lower()] = value.strip()
        return out

    def page(uri: str | None):
        number = (uri or "").strip("<>").removeprefix("urn:page:")
        return int(number) if number else None

    while stream.readline():
        head = fields()
        start = stream.readline()
        assert start.startswith(b"HTTP/"), "not a web response"
        size = int(fields()["content-length"])
        kind, digest, payload = head["warc-type"], head["warc-payload-digest"].removeprefix("sha1:"), None
        if kind == "response":
            payload = stream.read(size)
            if len(payload) != size or payload_digest(payload) != digest:
                raise ValueError(f"damaged record {head['warc-record-id']}")
        stream.read(4)
        yield (page(head["warc-record-id"]), head["warc-target-uri"], kind, page(head.get("warc-refers-to")),
               digest, size, payload)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``, with its payload checked against its digest.

    A revisit has no payload of its own; its length and digest are those of the
    payload that it refers to.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    return map_rows(files, lambda: _records, RECORD_SCHEMA, rows_per_batch=1)
