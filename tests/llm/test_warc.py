"""Archives: exact round trips, standard framing, and errors for damaged records."""

from __future__ import annotations

import glob
import gzip
import hashlib
import io

import pytest

from tablecraft.llm import warc

LONG = "<p>é" + "x" * 200
PAGES = [(5, "http://a/ ä?q=1", LONG), (3, None, LONG), (3, "http://b", LONG), (None, "http://c\r\nX: y", LONG), (9, "u", None),
         (10, "u", ""), (11, "u", "short"), (12, "u", "short"), (13, "u", "\r\n\r\nWARC/1.1" * 30_000), (None, "u", "y" * 150)]


def test_round_trip(spark, workdir):
    pages = spark.createDataFrame([(*p, 1) for p in PAGES], "page_id long, url string, html string, digest int").repartition(3)
    archives = warc.write_archives(pages, f"{workdir}/out", archive_bytes=400)
    got = warc.read_archives(archives).collect()
    assert archives.agg({"records": "sum"}).first()[0] == len(got) == len(PAGES) and archives.count() > 3
    for r in got:
        again = r.record_type == "revisit"
        assert again == (r.payload is None) == (r.refers_to is not None)
        if not again:
            assert (r.payload_bytes, r.payload_digest) == (len(r.payload), hashlib.sha256(r.payload).hexdigest())
    kept = sorted(str((r.page_id, r.payload.decode())) for r in got if r.payload is not None)
    assert kept == sorted(str((i, h or "")) for i, _, h in PAGES if (i, h) not in ((5, LONG), (None, LONG)))
    digest = hashlib.sha256(LONG.encode()).hexdigest()
    assert sorted(str((r.page_id, r.refers_to, r.payload_bytes, r.payload_digest)) for r in got if r.payload is None) == sorted(
        str((i, 3, len(LONG.encode()), digest)) for i in (5, None))
    plain = b"".join(gzip.open(p).read() for p in glob.glob(f"{workdir}/out/*.warc.gz"))
    assert plain.count(b"WARC-Record-ID: ") == len(PAGES) and b"\nX: y" not in plain


def test_no_pages(spark, workdir):
    archives = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{workdir}/out")
    assert warc.read_archives(archives).count() == 0


def test_damaged_records_are_errors():
    page = {"page_id": 1, "url": None, "html": "some text", "digest": hashlib.sha256(b"some text").hexdigest(), "revisit": False, "refers_to": None}
    good = warc.record(page, "2020-01-01T00:00:00Z")
    assert [r["payload"] for r in warc.records(io.BytesIO(good * 3))] == [b"some text"] * 3
    plain = gzip.decompress(good)
    # Deliberately damaged copies: changed text, lost end, wrong lengths.
    for bad in (plain.replace(b"some", b"same"), plain[:-2], plain + b"x", plain.replace(b"Content-Length: 9", b"Content-Length: 8")):
        with pytest.raises(ValueError):
            list(warc.records(io.BytesIO(gzip.compress(bad))))
    with pytest.raises(ValueError):
        list(warc.records(io.BytesIO(good + good[:40])))


def test_pages_of_a_folder(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet").collect()
    first = {}
    for p in pages:
        if p.page_id is not None:
            first[p.html] = min(p.page_id, first.get(p.html, p.page_id))
    wanted = []
    for p in pages:
        payload = (p.html or "").encode()
        source = first.get(p.html) if len(payload) >= 100 else None
        again = source is not None and source != p.page_id
        wanted.append((p.page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", source if again else None))
    assert sorted(map(str, wanted)) == sorted(str(tuple(r)) for r in warc.archived_pages(spark, odd).collect())
