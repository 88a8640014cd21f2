"""Web pages in WARC archives: written with one gzip member per record, and read back in sequence."""

from __future__ import annotations

import hashlib
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.tables import fresh_folder, read_table

_CHUNK = 1 << 18
_END = b"\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _lines(*pairs: tuple[str, object]) -> bytes:
    return "".join(f"{k}: {v}\r\n" for k, v in pairs if v is not None).encode()


def _page_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record(page: dict, date: str) -> bytes:
    """A gzip member with the record of a page; one that ``refers_to`` another page has no payload of its own."""
    payload = (page["html"] or "").encode()
    again = page["revisit"]
    block = b"HTTP/1.1 200 OK\r\n" + _lines(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))) + b"\r\n"
    block += b"" if again else payload
    url = page["url"]
    head = b"WARC/1.1\r\n" + _lines(
        ("WARC-Type", "revisit" if again else "response"),
        ("WARC-Record-ID", _page_uri(page["page_id"])),
        ("WARC-Date", date),
        ("WARC-Target-URI", None if url is None else urllib.parse.quote(url, safe="%/:=&?~#+!$,;'@()*[]")),
        ("WARC-Payload-Digest", f"sha256:{page['digest']}"),
        ("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}"),
        ("WARC-Profile", _SAME_PAYLOAD if again else None),
        ("WARC-Refers-To", _page_uri(page["refers_to"]) if again else None),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", len(block)))
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head + b"\r\n" + block + _END) + packer.flush()


class _Member:
    """Reads one gzip member after the other, a chunk at a time."""

    def __init__(self, file: BinaryIO):
        self.file, self.packed = file, b""

    def begin(self) -> bool:
        """Go to the next member; False at the end of the archive."""
        self.packed = self.packed or self.file.read(_CHUNK)
        self.plain, self.unpacker = b"", zlib.decompressobj(wbits=31)
        return bool(self.packed)

    def more(self) -> bytes:
        while not self.unpacker.eof:
            self.packed = self.packed or self.file.read(_CHUNK)
            if not self.packed:
                raise ValueError("the archive ends within a record")
            plain = self.unpacker.decompress(self.packed, _CHUNK)
            self.packed = self.unpacker.unused_data if self.unpacker.eof else self.unpacker.unconsumed_tail
            if plain:
                return plain
        raise ValueError("a record is shorter than it says")

    def until(self, mark: bytes) -> bytes:
        parts = self.plain
        while mark not in parts:
            parts += self.more()
        head, _, self.plain = parts.partition(mark)
        return head

    def exactly(self, size: int) -> bytes:
        parts, have = [self.plain], len(self.plain)
        while have < size:
            parts.append(self.more())
            have += len(parts[-1])
        whole = b"".join(parts)
        self.plain = whole[size:]
        return whole[:size]

    def end(self) -> None:
        """The member holds nothing more."""
        if self.plain:
            raise ValueError("a record is longer than it says")
        while not self.unpacker.eof:
            self.packed = self.packed or self.file.read(_CHUNK)
            if not self.packed or self.unpacker.decompress(self.packed):
                raise ValueError("a record does not end where it says")
            self.packed = self.unpacker.unused_data


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode().split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def records(file: BinaryIO) -> Iterator[dict]:
    """The pages of an archive in order.  A digest or length that does not fit the content is an error."""
    member = _Member(file)
    while member.begin():
        head = _fields(member.until(_END))
        block = member.exactly(int(head["content-length"]))
        if member.exactly(len(_END)) != _END:
            raise ValueError("a record has no end mark")
        member.end()
        if head["warc-block-digest"] != f"sha256:{hashlib.sha256(block).hexdigest()}":
            raise ValueError(f"the content of {head['warc-record-id']} does not have its digest")
        http, _, payload = block.partition(_END)
        digest, again = head["warc-payload-digest"].removeprefix("sha256:"), head["warc-type"] == "revisit"
        size = int(_fields(http)["content-length"])
        if not again and (size != len(payload) or digest != hashlib.sha256(payload).hexdigest()):
            raise ValueError(f"the payload of {head['warc-record-id']} does not have its digest")
        url = head.get("warc-target-uri")
        yield {"page_id": _page_id(head["warc-record-id"]), "url": url, "record_type": head["warc-type"],
               "payload_bytes": size, "payload_digest": digest, "refers_to": _page_id(head.get("warc-refers-to")),
               "payload": None if again else payload}


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_shared: int = 100,
                   archive_bytes: int = 256 << 20) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to archives in ``folder``; returns their paths and records.

    Of pages with equal payloads of ``least_shared`` bytes or more, the one with
    the smallest id holds the payload and the others refer to it; rows that repeat
    that smallest id hold it too.  A null page is an empty payload.  Null ids come
    after all others.

    Tasks write archives under names of their own into the folder, which all
    executors must reach, and only finished tasks enter their archives in the
    list, kept beside them.  What a lost task wrote is not in the list.
    """
    html = F.coalesce("html", F.lit(""))
    known = pages.select("page_id", "url", "html", F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("size"))
    shared = (known.where(F.col("size") >= least_shared).groupBy("digest")
              .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1 and first_id is not null"))
    again = F.coalesce(F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id")), F.lit(False))
    planned = known.join(shared.drop("n"), "digest", "left").select(
        "page_id", "url", F.when(~again | (F.col("size") > 0), F.col("html")).alias("html"), "digest",
        again.alias("revisit"), F.when(again, F.col("first_id")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, path, n, size, done = None, "", 0, 0, []
        for batch in batches:
            for page in (row for k in range(batch.num_rows) for row in batch.slice(k, 1).to_pylist()):
                if out is None:
                    path = f"pages-{uuid.uuid4().hex}.warc.gz"
                    out, n, size = store.open_output_stream(f"{root}/{path}", compression=None), 0, 0
                packed = record(page, date)
                out.write(packed)
                n, size = n + 1, size + len(packed)
                if size >= archive_bytes:
                    out.close()
                    done.append((f"{folder}/{path}", n))
                    out = None
        if out is not None:
            out.close()
            done.append((f"{folder}/{path}", n))
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())],
                                         ["path", "records"])

    planned.mapInArrow(write, "path string, records long").write.parquet(f"{folder}/archives")
    return pages.sparkSession.read.parquet(f"{folder}/archives")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The pages of all archives that ``archives`` lists by ``path``, each archive read by one task in sequence.

    Columns: ``page_id``, ``url``, ``record_type`` (response or revisit),
    ``payload_bytes`` and ``payload_digest`` (SHA-256) of the full payload,
    ``refers_to`` and, if asked for, ``payload`` (null in a revisit).
    """
    schema = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long"
              + ", payload binary" * payloads)
    arrow = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                       ("payload_digest", pa.string()), ("refers_to", pa.int64()), *[("payload", pa.binary())] * payloads])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = pafs.FileSystem.from_uri(path)
                held, size = [], 0
                with store.open_input_stream(name, compression=None) as file:
                    for page in records(file):
                        held.append(page)
                        size += len(page["payload"] or b"") * payloads + 200
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(held, arrow)
                            held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, arrow)

    spread = archives.select("path").repartition(int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return spread.mapInArrow(read, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives in the shared folder and list what the archives hold."""
    archives = write_archives(read_table(spark, folder, "pages"), fresh_folder(spark, "warc"))
    return read_archives(archives, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
