"""WARC archives in seekable Zstandard bundles.

Records are packed into frames that can be decompressed on their own. A bundle ends with a
skippable frame that holds a seek table: the compressed and the full size of every frame. An index
maps each record to its bundle, its frame and its offset in the decompressed frame, so one record
costs one small read.

Tasks write bundles under names of their own and return the index of what they wrote. Only rows
of tasks that Spark accepts reach the index, so a bundle left by a lost or repeated task is never
read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.session import HadoopFs

FRAME_BYTES = 1 << 20
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_RECORD_ID = "urn:page:"
_INDEX = "record_id string, bundle string, frame bigint, offset bigint, length bigint"
_READ = "record_id string, record_type string, refers_to string, payload_bytes bigint, payload_digest string, payload binary"


def sha1_base32(payload) -> F.Column:
    """The SHA-1 of a column in upper-case base32: 20 bytes are 32 digits of 5 bits."""
    digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    hexes = F.sha1(payload)
    groups = [F.conv(F.substring(hexes, 1 + 5 * i, 5), 16, 10).cast("int") for i in range(8)]
    return F.concat(
        *[F.substr(F.lit(digits), F.shiftright(g, s).bitwiseAND(31) + 1, F.lit(1)) for g in groups for s in (15, 10, 5, 0)]
    )


def _record(row: dict, payload: bytes) -> bytes:
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    body = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{_RECORD_ID}{row['record_id']}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": (row["url"] or "").translate({13: "%0D", 10: "%0A"}),
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<{_RECORD_ID}{row['refers_to']}>"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return head.encode() + b"\r\n" + body + b"\r\n\r\n"


def _headers(block: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:] if ": " in line)


def parse_record(data: bytes, at: int) -> tuple[dict, int]:
    """The record that starts at an offset of a decompressed frame, and where it ends.

    Size and digest of a payload are those of the bytes read; a revisit has them in its headers.
    """
    split = data.index(b"\r\n\r\n", at)
    fields = _headers(data[at:split])
    start, end = split + 4, split + 4 + int(fields["Content-Length"])
    http = data.index(b"\r\n\r\n", start, end)
    name = lambda key: fields[key][1 + len(_RECORD_ID) : -1] if key in fields else None
    payload = data[http + 4 : end] if fields["WARC-Type"] == "response" else None
    if payload is None:
        size, digest = int(_headers(data[start:http])["Content-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    else:
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    record = {
        "record_id": name("WARC-Record-ID"),
        "record_type": fields["WARC-Type"],
        "refers_to": name("WARC-Refers-To"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }
    return record, end + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing frame of a bundle, from the compressed and full size of each frame."""
    body = b"".join(struct.pack("<II", *sizes) for sizes in frames) + struct.pack("<IBI", len(frames), 0, _SEEKABLE)
    return struct.pack("<II", _SKIPPABLE, len(body)) + body


def read_seek_table(file, size: int) -> list[tuple[int, int]]:
    """The start and compressed size of each frame of a bundle."""
    file.seek(size - 9)
    n, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEKABLE:
        raise ValueError("not a seekable bundle")
    file.seek(size - 9 - 8 * n)
    sizes = [a for a, _ in struct.iter_unpack("<II", file.read(8 * n))]
    starts = [0]
    for s in sizes:
        starts.append(starts[-1] + s)
    return list(zip(starts, sizes))


def _bundles(spark: SparkSession, folder: str) -> str:
    """Where an archive's bundles lie. Without a scheme, a path is on the file system that Spark writes to."""
    return HadoopFs(spark, folder).qualified(f"{folder}/bundles")


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return (fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)) if uri.startswith("file:") else fs.FileSystem.from_uri(uri)


def write_archive(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each page of ``pages`` (page_id, url, html) and return the index.

    A null page is an empty one. Of pages with equal content, that with the smallest page_id is
    stored whole; the others are revisit records that point to it. Pages without page_id are
    stored whole under an empty id. ``folder`` is a new folder on storage that all tasks share.
    """
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    full = pages.select("page_id", "url", html.alias("payload"), F.sha1(html).alias("sha1"))
    firsts = f"{folder}/first-pages"
    full.groupBy("sha1").agg(F.min("page_id").alias("first")).write.parquet(firsts)
    refers_to = F.when(F.col("page_id") != F.col("first"), F.col("first"))
    records = full.join(spark.read.parquet(firsts), "sha1").select(
        F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("record_id"),
        refers_to.cast("string").alias("refers_to"),
        "url",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"),
        F.when(refers_to.isNull(), F.col("payload")).alias("payload"),
    )
    target = _bundles(spark, folder)
    files, path = _open(target)
    files.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _open(target)
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        packer, frames, frame, index = zstandard.ZstdCompressor(level=3), [], bytearray(), []
        out = None

        def close_frame() -> None:
            packed = packer.compress(bytes(frame))
            out.write(packed)
            frames.append((len(packed), len(frame)))
            frame.clear()

        for batch in batches:
            for row in batch.to_pylist():
                out = out or files.open_output_stream(f"{path}/{bundle}", compression=None)
                record = _record(row, row["payload"] or b"")
                index.append((row["record_id"], bundle, len(frames), len(frame), len(record)))
                frame += record
                if len(frame) >= FRAME_BYTES:
                    close_frame()
            if index:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*index)], ["record_id", "bundle", "frame", "offset", "length"])
                index = []
        if out:
            if frame:
                close_frame()
            out.write(seek_table(frames))
            out.close()

    records.mapInArrow(write, _INDEX).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_archive(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` lists: record_id, record_type, refers_to, payload_bytes,
    payload_digest and payload, which is null for revisits.

    Each frame is read once, whatever number of its records is wanted.
    """
    target = _bundles(index.sparkSession, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _open(target)
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for row in batch.to_pylist():
                name = f"{path}/{row['bundle']}"
                with files.open_input_file(name) as file:
                    start, size = read_seek_table(file, file.size())[row["frame"]]
                    file.seek(start)
                    data = unpacker.decompress(file.read(size))
                found = [parse_record(data, at)[0] for at in row["offsets"]]
                yield pa.RecordBatch.from_pylist(found, pa.schema([
                    ("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
                ]))

    frames = index.groupBy("bundle", "frame").agg(F.array_sort(F.collect_list("offset")).alias("offsets"))
    return frames.mapInArrow(read, _READ)
