"""Web archives in WARC format, each record compressed on its own with a shared dictionary.

An archive begins with a skippable Zstandard frame that holds the dictionary. Each record is a frame
of its own, so it can be read without the others. Spark's text writer puts the frames into files
and commits them, with an empty skippable frame as the line separator, which decoders pass over.
"""

from __future__ import annotations

import base64
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.streaming.tables import new_job_dir

DICTIONARY_MAGIC = 0x184D2A5D
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0)
LEAST_REVISITED = 1000
SAMPLES, LARGEST_SAMPLE, DICTIONARY_BYTES = 400, 64 << 10, 64 << 10
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string,"
    " payload_bytes long, payload binary"
)


def build_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for records like the samples; their own text if they are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _record(page: int | None, url: str | None, payload: bytes | None, size: int, digest: str, first: int | None, row: int) -> bytes:
    """A WARC record. A revisit has no payload, and repeats that of the page `first`."""
    name = lambda key: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{key}/{digest}')}>"
    head = {
        "WARC-Type": "response" if payload is not None else "revisit",
        "WARC-Record-ID": name(row),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Payload-Length": str(size),
    }
    if url:
        head["WARC-Target-URI"] = "".join(c if c > " " else f"%{ord(c):02X}" for c in url)
    if page is not None:
        head["Page-ID"] = str(page)
    if payload is None:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        if first is not None:
            head["Refers-To-Page-ID"] = str(first)
    block = HTTP_HEAD + (payload or b"")
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{field}: {value}\r\n" for field, value in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, page: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Archive every page in `folder`, one file for each task.

    The payload is the page's text in UTF-8; null is empty. Of records with equal payloads of at
    least LEAST_REVISITED bytes, the one with the largest page id is a response, and the others are
    revisits that refer to it; of repeated rows one is the response. The dictionary is learnt from
    SAMPLES records at most, of up to LARGEST_SAMPLE bytes.
    """
    spark, path = pages.sparkSession, new_job_dir(pages.sparkSession, "payloads")
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    rows = pages.select(F.col(page).alias("page"), F.col(url).alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload").cast("long")})
    rows.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    same = rows.where(F.col("size") >= LEAST_REVISITED).groupBy("digest")
    same = same.agg(F.max(F.struct("page", "row")).alias("kept"), F.count("*").alias("n")).where("n > 1")
    same.select("digest", "kept").write.parquet(f"{path}/repeated")
    rows = rows.join(spark.read.parquet(f"{path}/repeated"), "digest", "left")
    revisit = F.coalesce(F.col("kept.row") != F.col("row"), F.lit(False))
    rows = rows.select(
        "page", "url", F.when(~revisit, F.col("payload")).alias("payload"), "size", "digest", F.when(revisit, F.col("kept.page")).alias("first"), "row"
    )
    sizes = spark.read.parquet(f"{path}/rows").where(F.col("size").between(1, LARGEST_SAMPLE))
    chance = 4 * SAMPLES / max(sizes.count(), 1)
    sample = sizes.where(F.pmod(F.xxhash64("row"), F.lit(1_000_003)) < chance * 1_000_003).select("payload")
    shared = spark.sparkContext.broadcast(build_dictionary([bytes(r.payload) for r in sample.limit(SAMPLES).collect()]))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        known = zstandard.ZstdCompressionDict(words) if words else None
        packer = zstandard.ZstdCompressor(level=6, dict_data=known)
        head = [struct.pack("<II", DICTIONARY_MAGIC, len(words)) + words]
        for batch in batches:
            for low in range(0, batch.num_rows, 200):
                records = zip(*(column.to_pylist() for column in batch.slice(low, 200).columns), strict=True)
                frames = head + [packer.compress(_record(*record)) for record in records]
                head = []
                yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["value"])

    frames = rows.mapInArrow(write, "value binary").select(F.col("value").cast("string"))
    frames.write.option("lineSep", EMPTY_FRAME.decode()).option("maxRecordsPerFile", 0).text(folder)


def split_frames(archive: bytes) -> Iterator[tuple[int, int, bool]]:
    """Start and end of each frame of an archive, and whether decoders skip it."""
    at = 0
    while at < len(archive):
        magic, size = struct.unpack_from("<II", archive, at) if at + 8 <= len(archive) else (0, 0)
        start, skipped = at, magic >> 4 == 0x184D2A5
        if skipped:
            at += 8 + size
        else:
            checksum = 4 * (archive[at + 4] >> 2 & 1)
            at += zstandard.frame_header_size(archive[at : at + 18])
            last = False
            while not last:
                block = int.from_bytes(archive[at : at + 3], "little")
                last = bool(block & 1)
                at += 3 + (1 if block >> 1 & 3 == 1 else block >> 3)
            at += checksum
        yield start, at, skipped


def read_records(archive: bytes) -> Iterator[tuple]:
    """The fields of RECORD for each record of an archive; revisits have no payload."""
    reader = zstandard.ZstdDecompressor()
    for start, end, skipped in split_frames(archive):
        if skipped:
            if start == 0 and end > 8:
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(archive[8:end]))
            continue
        head, _, rest = reader.decompress(archive[start:end]).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
        page, first = fields.get("Page-ID"), fields.get("Refers-To-Page-ID")
        yield (
            int(page) if page else None,
            fields.get("WARC-Target-URI"),
            fields["WARC-Type"],
            int(first) if first else None,
            base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex(),
            int(fields["Payload-Length"]),
            payload if fields["WARC-Type"] == "response" else None,
        )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in a folder, with the fields of RECORD."""
    names = [field.strip().split(" ")[0] for field in RECORD.split(",")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                part = []
                for record in read_records(archive.as_py()):
                    part.append(dict(zip(names, record, strict=True)))
                    if len(part) == 200:
                        yield pa.RecordBatch.from_pylist(part, schema=schema)
                        part = []
                yield pa.RecordBatch.from_pylist(part, schema=schema)

    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[field.split()[-1]]) for name, field in zip(names, RECORD.split(","), strict=True)])
    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(read, RECORD)
