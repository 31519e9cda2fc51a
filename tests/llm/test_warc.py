"""Round trips of pages through dictionary-compressed archives."""

import base64
import hashlib

import zstandard

from sparkvault.llm.warc import compress, decompress, read_archives, write_archives


def _pages():
    html = lambda i: f"<html><body><p>{'page text ' * 20}{i % 50} é 😀\r\n\r\n</p></body></html>"
    rows = [(i, f"https://example.org/a b?{i}%20&x=ü\n", html(i), "clash") for i in range(300)]
    return rows + [(400, None, None, None), (401, "", "", None), (None, "u", "one of its kind", None), (None, "v", html(3), None)]


def test_round_trip(spark, tmp_path):
    rows = _pages()
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, payload string")
    folder = f"file://{tmp_path}/archives"
    assert sum(r.n_records for r in write_archives(pages, folder).collect()) == len(rows)
    got = read_archives(spark, folder).collect()
    assert len(got) == len(rows)
    by_payload = {}
    for page, _, html, _ in rows:
        by_payload.setdefault(html or "", []).append(page)
    found = {(r.page_id, r.url): r for r in got}
    for page, url, html, _ in rows:
        r, payload = found[page, url], (html or "").encode()
        first = max((p for p in by_payload[html or ""] if p is not None), default=None)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r.payload_bytes == len(payload)
        assert (r.record_type, r.refers_to) == (("response", None) if page == first else ("revisit", first))
        assert r.payload == (payload if page == first else None)


def test_small_payloads_may_stay_whole(spark, tmp_path):
    pages = spark.createDataFrame([(1, "a", "x" * 9), (2, "b", "x" * 9), (3, "c", "y" * 90), (4, "d", "y" * 90)], "page_id int, url string, html string")
    write_archives(pages, f"file://{tmp_path}/a", min_revisit_bytes=10).collect()
    got = read_archives(spark, f"file://{tmp_path}/a", id_type="int").collect()
    assert {r.page_id: r.record_type for r in got} == {1: "response", 2: "response", 3: "revisit", 4: "response"}


def test_records_are_frames_after_the_dictionary():
    records = [f"record {i} {'of the same words again ' * (i % 9)}".encode() for i in range(2000)] + [b"a" * 300_000]
    archive = compress(records)
    assert list(decompress(archive)) == records
    assert archive[:4] == bytes.fromhex("5d2a4d18")
    alone = sum(len(zstandard.compress(r)) for r in records)
    assert len(archive) - int.from_bytes(archive[4:8], "little") < 0.6 * alone
    assert list(decompress(compress([b"one"]))) == [b"one"]
