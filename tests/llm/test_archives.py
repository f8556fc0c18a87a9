"""Archives come back whole, and damaged ones as far as their records are sound."""

import gzip
import hashlib

from civicledger.llm.archives import Gap, read_archives, read_records, write_archives

LONG = "<p>Straße</p>\r\n\r\nWARC/1.1\r\n" * 60


def pages(spark):
    rows = [(1, "http://a/ b\n", LONG), (2, "http://b", LONG), (3, None, LONG), (4, "u", "short"), (5, "u", "short"),
            (6, "u", None), (7, "u", ""), (None, "u", LONG), (None, "u", "x" * 2000), (9, "u", "y" * 1000), (9, "u", "y" * 1000)]
    return spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, size int"), rows


def test_pages_come_back(spark, tmp_path):
    frame, rows = pages(spark)
    write_archives(frame, str(tmp_path / "w"))
    found = read_archives(spark, str(tmp_path / "w")).collect()
    assert len(found) == len(rows) and all(r.problem is None for r in found)
    expected = []
    for i, _, html in rows:
        data = (html or "").encode()
        whole = 3 if html == LONG and i != 3 else None
        expected.append((i or 0, len(data), hashlib.sha1(data).hexdigest(), "revisit" if whole else "response", whole or 0,
                         b"" if whole else data))
    assert sorted((r.page_id or 0, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to or 0, bytes(r.payload))
                  for r in found) == sorted(expected)


def test_no_pages(spark, tmp_path):
    write_archives(pages(spark)[0].limit(0), str(tmp_path / "w"))
    assert read_archives(spark, str(tmp_path / "w")).count() == 0


def record(number, payload):
    block = b"HTTP/1.1 200 OK\r\n\r\n" + payload
    return (b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:%d>\r\nWARC-Payload-Digest: sha1:%s\r\n"
            b"Content-Type: application/http\r\nContent-Length: %d\r\n\r\n" % (
                number, hashlib.sha1(payload).hexdigest().encode(), len(block)) + block + b"\r\n\r\n")


def summary(data):
    return [(x.offset, x.length, x.problem) if isinstance(x, Gap) else x.headers["warc-record-id"][10:-1]
            for x in read_records(data)]


def test_salvage():
    """The damage is made up: a changed byte, a missing end, noise between records."""
    r = [record(i, b"page %d\nWARC/1.0 in its text" % i * 9) for i in range(5)]
    changed = r[1].replace(b"page 1", b"page !", 1)
    assert summary(b"".join(r)) == ["0", "1", "2", "3", "4"]
    assert summary(r[0] + changed + r[2]) == ["0", (len(r[0]), len(r[1]), "wrong payload digest"), "2"]
    cut = r[1][:-30]
    assert summary(r[0] + cut + r[2] + r[3]) == ["0", (len(r[0]), len(cut), "wrong content length"), "2", "3"]
    noise = b"\x00noise\n"
    assert summary(noise + r[0] + noise) == [(0, 7, "no version line"), "0", (7 + len(r[0]), 7, "no version line")]
    packed = [gzip.compress(x) for x in r]
    broken = packed[1][:40] + b"\x00\x01" + packed[1][42:]
    assert summary(packed[0] + broken + packed[2] + packed[3][:50]) == [
        "0", (len(packed[0]), len(broken), "broken member"), "2",
        (len(packed[0] + broken + packed[2]), 50, "unfinished member")]
    assert summary(b"") == [] and summary(b"nothing here") == [(0, 12, "broken member")]


def test_a_damaged_member_keeps_the_records_before_the_damage():
    """The damage is made up: an archive in one member, cut off or with changed bytes."""
    r = [record(i, hashlib.sha512(b"%d" % i).hexdigest().encode() * 40) for i in range(60)]
    packed = gzip.compress(b"".join(r))
    found = summary(packed[:len(packed) // 2])
    assert found[-1] == (0, len(packed) // 2, "unfinished member") and 20 < len(found) - 1 < 40
    assert found[:-1] == [str(i) for i in range(len(found) - 1)]
    broken = packed[:4000] + b"\xff" * 50 + packed[4050:]
    found = summary(broken + gzip.compress(r[7]))
    assert found[-2:] == [(0, len(broken), "broken member"), "7"] and len(found) > 10


def test_many_members_take_linear_time():
    one = gzip.compress(record(1, b"x"))
    assert len(summary(one * 40_000)) == 40_000
