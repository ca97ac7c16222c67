"""Web archives with an index: pages are written as WARC records and read back by byte range.

Every task writes its own archive files and returns one index row for each record: archive,
offset, length, URL and digest. Readers select rows of the index, sort them by place and join
neighbouring records into one read. Repeated payloads are stored once; later records refer to
the first. Files of failed task attempts stay behind, but the index never names them.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.staging import stage
from tillstar.session import run_folder

INDEX = "page_id bigint, url string, archive string, offset bigint, length bigint, payload_digest string, record_type string, refers_to bigint"
SHORTEST_SHARED = 100
ARCHIVE_BYTES = 256 << 20
READ_BYTES, GAP_BYTES = 8 << 20, 64 << 10


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI as tasks see it, and the path in it."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def record_name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record: the page with its HTTP header, or only the header when it refers to another."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else "".join(c if c > " " else f"%{ord(c):02X}" for c in url),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": None if refers_to is None else record_name(refers_to),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    pack = zlib.compressobj(wbits=31)
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The record's header fields, its HTTP header fields and the payload that it holds."""
    def fields(part: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in part.decode().split("\r\n")[1:])

    head, rest = zlib.decompress(data, wbits=31).split(b"\r\n\r\n", 1)
    warc = fields(head)
    http, payload = rest[:int(warc["Content-Length"])].split(b"\r\n\r\n", 1)
    return warc, fields(http), payload


def first_of_payload(pages: DataFrame) -> DataFrame:
    """page_id, digest and refers_to of the pages whose payload, of SHORTEST_SHARED bytes or more, a smaller id has too."""
    rows = stage(pages.where(F.octet_length("html") >= SHORTEST_SHARED).select("page_id", "digest"), "payload-digests")
    first = rows.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("last > refers_to").drop("last")
    return rows.join(first, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write every page to archives under `folder` and return their index, itself stored as a table.

    `folder` is a URI that all executors reach. A null html counts as empty. Of pages with equal
    payloads the smallest page_id is stored, the others refer to it; short payloads are always stored.
    Repeated rows give a record each.
    """
    pages = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha2("html", 256))
    rows = pages.join(first_of_payload(pages), ["page_id", "digest"], "left").select("page_id", "url", F.col("html").cast("binary"), "refers_to")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        file = name = None
        try:
            for batch in batches:
                index = []
                for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    if file is None or file.tell() >= ARCHIVE_BYTES:
                        if file:
                            file.close()
                        store.create_dir(path, recursive=True)
                        name = f"{uuid.uuid4().hex}.warc.gz"
                        file = store.open_output_stream(f"{path}/{name}", compression=None)
                    record, offset = make_record(page_id, url, payload, refers_to, date), file.tell()
                    file.write(record)
                    index.append({"page_id": page_id, "url": url, "archive": f"{folder}/{name}", "offset": offset, "length": len(record),
                                  "payload_digest": hashlib.sha256(payload).hexdigest(),
                                  "record_type": "response" if refers_to is None else "revisit", "refers_to": refers_to})
                if index:
                    yield pa.RecordBatch.from_pylist(index, schema=INDEX_SCHEMA)
        finally:
            if file:
                file.close()

    return stage(rows.mapInArrow(write, INDEX), "archive-index")


INDEX_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
                          ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])


def joined_ranges(places: Iterable[tuple[str, int, int]]) -> Iterator[list[tuple[str, int, int]]]:
    """Runs of records, sorted by archive and offset, that one read can cover."""
    run: list = []
    for archive, offset, length in places:
        if run and (archive != run[0][0] or offset - sum(run[-1][1:]) > GAP_BYTES or offset + length - run[0][1] > READ_BYTES):
            yield run
            run = []
        run.append((archive, offset, length))
    if run:
        yield run


def read_archives(index: DataFrame) -> DataFrame:
    """Read the records that the given rows of an index name.

    Returns page_id, url, payload (null for records that refer to another), payload_bytes,
    payload_digest, record_type and refers_to, all taken from the archives. A payload that doesn't
    match its digest is an error.
    """
    schema = ("page_id bigint, url string, payload binary, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")

    def number(name: str | None) -> int | None:
        return int(name[10:-1]) if name and name != record_name(None) else None

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in joined_ranges(zip(*(c.to_pylist() for c in batch.columns))):
                store, path = open_folder(run[0][0])
                with store.open_input_file(path) as file:
                    data = file.read_at(sum(run[-1][1:]) - run[0][1], run[0][1])
                out = []
                for _, offset, length in run:
                    warc, http, payload = parse_record(data[offset - run[0][1]:offset - run[0][1] + length])
                    digest, whole = warc["WARC-Payload-Digest"].removeprefix("sha256:"), warc["WARC-Type"] == "response"
                    if whole and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"{warc['WARC-Record-ID']} in {run[0][0]} doesn't match its digest")
                    out.append((number(warc["WARC-Record-ID"]), warc.get("WARC-Target-URI"), payload if whole else None,
                                int(http["Content-Length"]), digest, warc["WARC-Type"], number(warc.get("WARC-Refers-To"))))
                kinds = (pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=[f.split()[0] for f in schema.split(", ")])

    # The index is small, what it stands for isn't: tasks follow the archives' bytes.
    total = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, total // ARCHIVE_BYTES)
    stretch = F.floor(F.col("offset") / READ_BYTES)
    places = index.select("archive", "offset", "length").repartition(tasks, "archive", stretch).sortWithinPartitions("archive", "offset")
    return places.mapInArrow(read, schema)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write every page to archives in the shared folder, and report each as read back from them."""
    index = write_archives(pages, run_folder(pages.sparkSession, "archives"))
    return read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
