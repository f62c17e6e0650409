"""Web archives (WARC) with an index that finds the captures of any URL.

An archive folder holds record files, in which every record is compressed on
its own, and an index of two levels.  The index sorts captures by reversed host
and path, in compressed blocks; a sparse directory names each block's first
key.  A look-up searches the directory, reads one block and then the records.
"""

from __future__ import annotations

import datetime as dt
import gzip
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from hashlib import sha1
from itertools import groupby, islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.llm.hot_keys import attach_groups
from stockledger.session import checkpoint_dir

# Payloads under this many bytes are always stored in full.
LEAST_REVISIT = 1000
# A record file is closed when it has grown to this many bytes.
FILE_BYTES = 1 << 30
# Captures in one compressed block of the index.
BLOCK_LINES = 500
END = b"\r\n\r\n"


def shared_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder that all machines see."""
    uri = re.sub(r"^s3a:", "s3:", re.sub(r"^file:/+", "/", uri))
    return fs.FileSystem.from_uri(uri)


def one_line(url: str | None) -> str:
    """A URL with its white space and control characters escaped; null is empty."""
    return re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "")


def url_key(url: str | None) -> str:
    """Sort key that puts the pages of a host, and hosts of a domain, side by side.

    ``http://www.Example.com:80/a?b`` becomes ``com,example,www:80)/a?b``.
    Text that has no host is its own key.
    """
    parts = re.fullmatch(r"[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?([^/?#:]*)([^/?#]*)(.*)", one_line(url))
    return ",".join(reversed(parts[1].lower().split("."))) + parts[2] + ")" + parts[3] if parts else one_line(url)


def record_bytes(
    page_id: str, url: str, payload: bytes, digest: str, refers_to: str | None, captured: str
) -> bytes:
    """A response with its payload, or a revisit that names the response holding it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>"]
    headers += [f"WARC-Date: {captured}", f"WARC-Target-URI: {one_line(url)}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        headers += [
            f"WARC-Refers-To: <urn:page:{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode() + END + block + END


def read_record(data: bytes) -> dict[str, str | int | bytes | None]:
    """Fields of a record; a payload that doesn't match its digest is an error."""
    head, _, rest = data.partition(END)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(END)
    digest, response = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "response"
    if response and sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    page = lambda name: fields[name][len("<urn:page:") : -1] or None if name in fields else None
    return {
        "page_id": page("WARC-Record-ID"),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": digest,
        "payload": payload if response else None,
    }


RECORD = "page_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def write_archive(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", captured: str | None = None
) -> None:
    """Write every page as a record below ``folder``, and their index.

    Of pages with equal payloads of at least 1000 bytes, the one with the
    largest id is a response and the others are revisits that refer to it.
    Others are responses.  ``captured`` is the records' date, now by default.

    A null page is an empty payload, and a null URL an empty one.  Rows
    repeated with the largest id are all responses.  A null id is written as
    an empty one and is never referred to.  Tasks that run again write new
    files, and the index names only those of the attempt that counted.
    """
    checkpoint_dir(pages.sparkSession)
    captured = captured or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"))
    size = F.octet_length("payload")
    rows = rows.withColumn("content", F.when(size >= LEAST_REVISIT, F.sha2("payload", 256)))
    groups = (
        rows.where("content is not null")
        .groupBy("content")
        .agg(F.max("page_id").alias("kept_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .checkpoint()
    )
    revisit = F.col("page_id").isNull() | (F.col("page_id") < F.col("kept_id"))
    found = attach_groups(rows, groups, "content", "n", "kept_id").select(
        F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page_id"),
        "url",
        "payload",
        F.when(revisit, F.col("kept_id")).cast("string").alias("refers_to"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = shared_folder(folder)
        system.create_dir(root)
        out, name, offset = None, "", 0
        for batch in batches:
            places = []
            for page_id, url, page, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None or offset >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                record = gzip.compress(record_bytes(page_id, url, page, sha1(page).hexdigest(), refers_to, captured), 6)
                out.write(record)
                places.append((url_key(url), name, offset, len(record)))
                offset += len(record)
            columns = zip(*places, strict=True) if places else [()] * 4
            types = (pa.string(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["key", "file", "start", "size"])
        if out is not None:
            out.close()

    write_index(found.mapInArrow(write, "key string, file string, start long, size long").checkpoint(), folder)


def write_index(captures: DataFrame, folder: str) -> None:
    """Write the captures, sorted by key, as compressed blocks with a directory for each file."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = shared_folder(folder)
        lines = ("\t".join(map(str, row)) for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        name, offset, directory, last = uuid.uuid4().hex, 0, [], ""
        block = list(islice(lines, BLOCK_LINES))
        if not block:
            return
        system.create_dir(root)
        with system.open_output_stream(f"{root}/{name}.cdx.gz", compression=None) as out:
            while block:
                data = gzip.compress("\n".join(block).encode(), 6)
                out.write(data)
                directory.append(f"{block[0].split(chr(9))[0]}\t{offset}\t{len(data)}")
                offset, last = offset + len(data), block[-1].split("\t")[0]
                block = list(islice(lines, BLOCK_LINES))
        with system.open_output_stream(f"{root}/{name}.idx", compression=None) as out:
            out.write("\n".join(directory).encode())
        yield pa.RecordBatch.from_pydict({"name": [name], "first_key": [directory[0].split("\t")[0]], "last_key": [last]})

    # Places part the captures of a frequent URL, so that they fill several files.
    ordered = captures.orderBy("key", "file", "start")
    ordered.mapInArrow(write, "name string, first_key string, last_key string").write.parquet(f"{folder}/files")


def find_captures(spark: SparkSession, folder: str, urls: DataFrame, url_col: str = "url") -> DataFrame:
    """Places of all captures of the given URLs: ``key``, ``file``, ``start`` and ``size``.

    URLs with one key are one question, asked once.  Each question goes to
    the index files whose keys enclose it, of which there is one row for each
    task that wrote the index.
    """
    files = spark.read.parquet(f"{folder}/files").orderBy("first_key", "last_key").collect()
    names, firsts, lasts = ([f[k] for f in files] for k in range(3))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [url_key(u) for u in batch.column("url").to_pylist()]
            asked = [(names[k], key) for key in keys for k in range(bisect_left(lasts, key), bisect_right(firsts, key))]
            yield pa.RecordBatch.from_arrays([pa.array([a[k] for a in asked], pa.string()) for k in (0, 1)], ["name", "key"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = shared_folder(folder)
        questions = (q for b in batches for q in zip(*(c.to_pylist() for c in b.columns), strict=True))
        for name, keys in groupby(questions, lambda q: q[0]):
            directory = [line.split("\t") for line in system.open_input_file(f"{root}/{name}.idx").read().decode().split("\n")]
            starts, loaded, lines = [d[0] for d in directory], -1, []
            with system.open_input_file(f"{root}/{name}.cdx.gz") as blocks:
                for key, _ in groupby(q[1] for q in keys):
                    block = max(bisect_left(starts, key) - 1, 0)
                    while block < len(starts) and starts[block] <= key:
                        if block != loaded:
                            _, offset, size = directory[block]
                            text = gzip.decompress(blocks.read_at(int(size), int(offset))).decode()
                            loaded, lines = block, [line.split("\t") for line in text.split("\n")]
                        low, high = (side(lines, key, key=lambda line: line[0]) for side in (bisect_left, bisect_right))
                        if low < high:
                            columns = list(zip(*lines[low:high], strict=True))
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(columns[0]), pa.array(columns[1]), *(pa.array([int(x) for x in c]) for c in columns[2:])],
                                ["key", "file", "start", "size"],
                            )
                        block += 1

    asked = urls.select(F.col(url_col).alias("url")).distinct().mapInArrow(route, "name string, key string")
    return (
        asked.repartition("name").sortWithinPartitions("name", "key").mapInArrow(search, "key string, file string, start long, size long")
    )


def read_captures(captures: DataFrame, folder: str) -> DataFrame:
    """Records at the given places, each file read from front to back.

    Returns ``page_id`` and ``refers_to`` as text, ``url``, ``record_type``,
    ``payload_bytes`` and ``payload_digest`` (SHA-1) of the full payload, and
    ``payload``, which is null for revisits.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = shared_folder(folder)
        name, source = None, None
        for batch in batches:
            records = []
            for file, start, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if file != name:
                    name, source = file, system.open_input_file(f"{root}/{file}")
                records.append(read_record(gzip.decompress(source.read_at(size, start))))
            yield pa.RecordBatch.from_pylist(records, schema)

    text, number = pa.string(), pa.int64()
    schema = pa.schema(
        [("page_id", text), ("url", text), ("record_type", text), ("refers_to", text), ("payload_bytes", number), ("payload_digest", text), ("payload", pa.binary())]
    )
    places = captures.select("file", "start", "size").repartition("file").sortWithinPartitions("file", "start")
    return places.mapInArrow(read, RECORD)
