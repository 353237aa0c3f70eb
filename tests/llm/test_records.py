"""Web archives, token counts and dated URL lists over small made-up rows."""

import datetime
import hashlib
import io

import numpy as np
import pytest
import zstandard

from dropsignal.llm import tokens, url_lists, warc

PAGES = "page_id long, url string, html string, payload int"


def test_archive_round_trip(spark, scratch):
    long = "<p>é" + "x" * 200
    rows = [(5, "http://a/ b\r\n", long, 1), (3, None, long, 1), (9, "http://c", long, 2), (1, "http://d", None, 3),
            (2, "http://e", "", 3), (4, "u", "tiny", 4), (6, "u", "tiny", 4), (None, "u", long, 5), (7, "u", "a\r\n\r\nb" * 40, 6)]
    warc.write_bundles(spark.createDataFrame(rows, PAGES).coalesce(1), f"{scratch}/warc", frame_bytes=600)
    got = {r.page_id: r for r in warc.read_bundles(spark, f"{scratch}/warc").collect()}
    assert len(got) == len(rows)
    for page_id, _, html, _ in rows:
        data = (html or "").encode()
        record = got[page_id]
        assert (record.payload_bytes, record.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        revisit = html == long and page_id != 3
        assert (record.record_type, record.refers_to) == (("revisit", 3) if revisit else ("response", None))
        assert record.payload == (None if revisit else data)


def test_one_record_is_fetched_from_its_frame(spark, scratch):
    pages = [(i, f"http://a/{i}", f"<p>{i}</p>" * (20 + i), 0) for i in range(60)] + [(90, None, "<p>7</p>" * 27, 0)]
    warc.write_bundles(spark.createDataFrame(pages, PAGES), f"{scratch}/fetch", frame_bytes=2000)
    places = {r.page_id: r for r in warc.locations(spark, f"{scratch}/fetch").collect()}
    assert set(places) == {page[0] for page in pages}
    assert len({(r.path, r.start) for r in places.values()}) > 5
    for page_id in (0, 31, 59):
        assert warc.fetch_record(spark, places[page_id])["payload"] == pages[page_id][2].encode()
    assert warc.fetch_record(spark, places[90])["refers_to"] == 7


def test_bundle_is_plain_zstandard_with_independent_frames():
    records = [(i, b"%d" % i * 50) for i in range(1, 30)]
    bundle = warc.pack(records, frame_bytes=300) + bytes.fromhex("b1ea928f")
    reader = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(bundle), read_across_frames=True)
    assert reader.read() == b"".join(data for _, data in records)
    assert len({frame for _, frame, _, _ in warc.record_index(bundle)}) > 5
    assert list(warc.unpack(bundle, {7, 20})) == [records[6], records[19]]
    with pytest.raises(ValueError):
        warc.record_index(bundle[:-1])


def test_archive_of_no_pages(spark, scratch):
    warc.write_bundles(spark.createDataFrame([], PAGES), f"{scratch}/none")
    assert warc.read_bundles(spark, f"{scratch}/none").count() == 0


def test_line_tokens_add_up_to_the_whole(spark):
    vocabulary = tokens.read_vocabulary()
    texts = ["one two\n\n\n three\nfour", "", None, "\n", "é ñandú\nü" * 50, "no break", "ends\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for rule in tokens.RULES:
        rows = tokens.count_by_section(docs, vocabulary, rule).collect()
        for i, text in enumerate(texts):
            mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.section)
            encoding, _ = tokens._encoder(vocabulary)
            assert sum(r.n_tokens for r in mine) == len(encoding.encode_ordinary(text or ""))
            assert mine[0].start == 0 and mine[-1].end == len((text or "").encode())
            assert all(a.end == b.start for a, b in zip(mine, mine[1:]))
    assert sum(r.n_crossing for r in rows) > 0


def test_a_crossing_token_goes_to_one_section():
    ends, sections = np.array([2, 6, 9]), np.array([3, 5, 9])
    owner, crossing = tokens.owners(ends, sections, "most")
    assert owner.tolist() == [0, 1, 2] and crossing.tolist() == [False, True, False]
    assert tokens.owners(ends, sections, "start")[0].tolist() == [0, 0, 2]


def test_captures_meet_the_entries_of_their_day(spark):
    def day(n):
        return datetime.date(2024, 1, n)

    entries = [("b.com", "block", day(3)), ("b.com", None, day(6)), ("A.b.com", "allow", day(4)), ("b.com", "allow", day(3)),
               (None, "block", day(1)), ("c.org", "block", None)]
    urls = ["http://a.b.com/x", "https://user@B.COM:8080?q", "//x.a.b.com.", "http://bb.com", None, "no host", "http://c.org"]
    captures = [(i * 10 + d, url, day(d), "other") for i, url in enumerate(urls) for d in range(1, 9)] + [(999, urls[0], None, "")]
    got = url_lists.judge_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_on date, host string"),
        spark.createDataFrame(entries, "domain string, verdict string, listed_on date"),
    ).collect()
    verdicts = {r.page_id: r.verdict for r in got}
    assert len(got) == len(captures)
    assert [verdicts[d] for d in range(1, 9)] == [None, None, "block", *["allow"] * 5]
    assert [verdicts[10 + d] for d in range(1, 9)] == [None, None, "block", "block", "block", None, None, None]
    assert [verdicts[20 + d] for d in range(1, 9)] == [verdicts[d] for d in range(1, 9)]
    assert not any(v for page_id, v in verdicts.items() if page_id > 30)
    assert {r.domain for r in got if r.verdict == "allow"} == {"a.b.com"}
