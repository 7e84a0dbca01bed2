"""Web archives as seekable Zstandard bundles.

Records are grouped into frames that can be decompressed on their own.  A seek table in a
skippable frame at the end lists the frames' sizes, as the seekable Zstandard format has it, and
an index table maps each record to its frame and its place inside.  Any Zstandard tool can
still read a bundle from start to end.

The index is stored by Spark only when a task succeeds.  Bundles of tasks that were lost and
run again are in no index, so readers never see them.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.session import ship_package
from stratus.sources.tables import stored

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 128 << 20
READ_BYTES = 8 << 20  # compressed bytes that one task reads back
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = ("record_id long, bundle string, frame int, frame_offset long, frame_length long, "
          "record_offset long, record_length long")

_PLACES = pa.schema([("record_id", pa.int64()), ("bundle", pa.string()), ("frame", pa.int32()),
                     ("frame_offset", pa.int64()), ("frame_length", pa.int64()),
                     ("record_offset", pa.int64()), ("record_length", pa.int64())])


def arrow_address(folder: str) -> str:
    """The address by which Arrow knows a folder that Spark calls by a name of its own."""
    for known, same in (("s3a://", "s3://"), ("s3n://", "s3://"), ("dbfs:/", "/dbfs/")):
        if folder.startswith(known):
            return same + folder.removeprefix(known).lstrip("/")
    return folder


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the SHA-1 of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page_id, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names an equal one."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    address = "".join((url or "about:blank").split())
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
              "WARC-Date": date, "WARC-Target-URI": address,
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
              "Content-Type": "application/http; msgtype=response",
              "Content-Length": str(len(block))}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _PROFILE}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_records(data: bytes, at: int = 0) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """(fields, HTTP head, payload) of each record in decompressed frames, from ``at`` on."""
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")
        fields = dict(x.split(": ", 1) for x in lines[1:])
        begin = end + 4
        at = begin + int(fields["Content-Length"])
        cut = data.index(b"\r\n\r\n", begin, at) + 4
        yield fields, data[begin:cut], data[cut:at]
        at += 4


class BundleWriter:
    """Writes one bundle frame by frame and keeps where each record went."""

    def __init__(self, folder: str, frame_bytes: int):
        import zstandard

        system, path = fs.FileSystem.from_uri(arrow_address(folder))
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self.file = system.open_output_stream(f"{path}/{self.name}", compression=None)
        self.packer = zstandard.ZstdCompressor(level=3)
        self.frame_bytes, self.size = frame_bytes, 0
        self.frames: list[tuple[int, int]] = []
        self.index: list[tuple] = []
        self._open: list[bytes] = []
        self._ids: list[tuple] = []
        self._filled = 0

    def add(self, record_id, record: bytes) -> None:
        self._ids.append((record_id, self._filled, len(record)))
        self._open.append(record)
        self._filled += len(record)
        if self._filled >= self.frame_bytes:
            self._end_frame()

    def _end_frame(self) -> None:
        if self._open:
            packed = self.packer.compress(b"".join(self._open))
            self.file.write(packed)
            self.index += [(i, self.name, len(self.frames), self.size, len(packed), at, n)
                           for i, at, n in self._ids]
            self.frames.append((len(packed), self._filled))
            self.size += len(packed)
            self._open, self._ids, self._filled = [], [], 0

    def close(self) -> list[tuple]:
        self._end_frame()
        entries = b"".join(struct.pack("<II", *x) for x in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.file.write(struct.pack("<II", _SKIPPABLE, len(entries) + len(footer))
                        + entries + footer)
        self.file.close()
        return self.index


def seek_table(file) -> list[tuple[int, int]]:
    """(offset, compressed size) of every frame, from the end of an open bundle."""
    size = file.size()
    n, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
    if magic != _SEEKABLE:
        raise ValueError("the file does not end with a seek table")
    entries = struct.iter_unpack("<II", file.read_at(8 * n, size - 9 - 8 * n))
    frames, at = [], 0
    for packed, _ in entries:
        frames.append((at, packed))
        at += packed
    return frames


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html", date: str = "2024-01-01T00:00:00Z",
                  frame_bytes: int = FRAME_BYTES, bundle_bytes: int = BUNDLE_BYTES) -> DataFrame:
    """Write a WARC record per page below ``folder`` and return the stored record index.

    Of pages with equal payloads the one with the largest id is a response and the others
    revisit it.  A null payload is empty, a null address becomes ``about:blank``, and rows
    that share an id are written one by one.  ``folder`` must be one that all executors reach.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(payload_col, F.lit("")).alias("payload"))
    digests = rows.select("id", F.sha1("payload").alias("digest"))
    latest = digests.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("_n"))
    # The pages meet their decision by id: equal payloads may be very many, equal ids are not.
    revisits = (digests.join(latest.where("_n > 1"), "digest").where("id < refers_to")
                .select("id", "digest", "refers_to").distinct())
    decided = (rows.withColumn("digest", F.sha1("payload")).join(revisits, ["id", "digest"], "left")
               .select("id", "url", "payload", "refers_to"))

    system, path = fs.FileSystem.from_uri(arrow_address(folder))
    system.create_dir(f"{path}/bundles", recursive=True)

    def placed(index: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(x, t.type) for x, t in zip(zip(*index), _PLACES)], schema=_PLACES)

    def write(batches):
        writer = None
        for batch in batches:
            for row in batch.to_pylist():
                writer = writer or BundleWriter(f"{folder}/bundles", frame_bytes)
                writer.add(row["id"], make_record(row["id"], row["url"], row["payload"].encode(),
                                                  row["refers_to"], date))
                if writer.size >= bundle_bytes:
                    yield placed(writer.close())
                    writer = None
        if writer:
            yield placed(writer.close())

    return stored(pages.sparkSession, decided.mapInArrow(write, _INDEX), f"{folder}/index")


def read_archive(spark: SparkSession, folder: str, record_ids: DataFrame | None = None
                 ) -> DataFrame:
    """The records of an archive; with ``record_ids`` only the frames that hold those are read.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest``,
    ``payload_bytes`` (also for revisits) and ``payload`` (null for revisits).  A response
    whose payload does not match its digest is an error.
    """
    ship_package(spark)
    index = spark.read.parquet(f"{folder}/index")
    if record_ids is not None:
        index = index.join(record_ids.select(F.col(record_ids.columns[0]).alias("record_id"))
                           .distinct(), "record_id", "left_semi")
    # The index is small, so the planner would give all frames to one task.
    size = (index.groupBy("bundle", "frame").agg(F.first("frame_length").alias("size"))
            .agg(F.sum("size")).first()[0] or 0)
    frames = index.repartition(-(-size // READ_BYTES) or 1, "bundle", "frame").groupBy("bundle", "frame").agg(
        F.first("frame_offset").alias("at"), F.first("frame_length").alias("size"),
        F.collect_list("record_offset").alias("records"))  # a frame holds about 1 MB
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_digest", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def number(name: str | None) -> int | None:
        digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def read(batches):
        import zstandard

        system, path = fs.FileSystem.from_uri(arrow_address(folder))
        for batch in batches:
            for row in batch.to_pylist():
                with system.open_input_file(f"{path}/bundles/{row['bundle']}") as file:
                    offset, size = seek_table(file)[row["frame"]]
                    if (offset, size) != (row["at"], row["size"]):
                        raise ValueError(f"{row['bundle']}: the index and the seek table differ")
                    data = zstandard.ZstdDecompressor().decompress(file.read_at(size, offset))
                out = []
                for at in sorted(row["records"]):
                    fields, http, payload = next(parse_records(data, at))
                    response = fields["WARC-Type"] == "response"
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if response and payload_digest(payload) != digest:
                        raise ValueError(f"{fields['WARC-Record-ID']}: damaged payload")
                    length = int(http.split(b"Content-Length: ")[1].split(b"\r\n")[0])
                    out.append((number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"],
                                fields["WARC-Type"], number(fields.get("WARC-Refers-To")), digest,
                                length, payload if response else None))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t.type) for x, t in zip(zip(*out), schema)], schema=schema)

    return frames.mapInArrow(read, "page_id long, url string, record_type string, refers_to long, "
                             "payload_digest string, payload_bytes long, payload binary")
