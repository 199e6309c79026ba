"""URL rules and web archives, on made-up pages."""

import hashlib
import io
import random
import re

from claimlens.llm.url_rules import RULES, judge_urls
from claimlens.llm.web_archives import (
    VERSION,
    RangeReader,
    file_mark,
    parse_record,
    read_archives,
    read_mark,
    record_bytes,
    write_archives,
)

HOSTS = ["a.example.net", "example.net", "notexample.net", "EXAMPLE.com", "b.example.org", "org", "net", "x.y"]
PATHS = ["", "/", "/en/", "/en", "/de/1", "/fr/2?q=/en/", "#/de/", "?/fr/", "/fr/#x"]


def judged(url, rules, default="allow"):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [(len(h + p), h + p, v) for h, p, v in rules if found and (host == h or host.endswith(f".{h}")) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, default)))


def test_rules_equal_brute_force(spark):
    urls = [f"{scheme}://{h}{p}" for scheme in ("http", "x") for h in HOSTS for p in PATHS] + [None, "", "no scheme/en/", "://net/"]
    rows = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id LONG, url STRING, verdict STRING")
    many = [*RULES, *((f"h{i}.example", f"/{i % 7}", "block") for i in range(500))]
    for rules in (RULES, many):
        found = judge_urls(rows, spark.createDataFrame(rules, "host STRING, path STRING, verdict STRING")).collect()
        assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found} == {i: judged(u, rules) for i, u in enumerate(urls)}
    empty = spark.createDataFrame([], "host STRING, path STRING, verdict STRING")
    assert {r.verdict for r in judge_urls(rows, empty).collect()} == {"allow"}
    assert judge_urls(rows.where("false"), spark.createDataFrame(RULES)).collect() == []


def page(i, payload, refers_to=None):
    return {"page_id": i, "url": f"http://x/{i}", "payload": payload, "size": len(payload), "digest": hashlib.sha256(payload).hexdigest(), "refers_to": refers_to}


def test_each_record_belongs_to_one_range():
    """Payloads hold the gzip magic number and whole gzip members, stored without compression gains."""
    rnd = random.Random(4)
    inner = record_bytes(page(99, b"inner"))
    records = [record_bytes(page(i, rnd.choice([b"", rnd.randbytes(3000), b"\x1f\x8b\x08" + rnd.randbytes(50), inner]))) for i in range(40)]
    data = b"".join(records)
    for step in (700, 5000, len(data)):
        found = [parse_record(r)["page_id"] for at in range(0, len(data), step) for r in RangeReader(io.BytesIO(data), at, at + step, 512)]
        assert found == list(range(40))


def test_archives_round_trip(spark, scratch):
    big, same = "é" * 300_000, "y" * 100
    html = {1: None, 2: "", 3: big, 4: same, 5: same, 6: same, 7: "z" * 99, 8: "z" * 99}
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://x/{i}\r\n", h) for i, h in html.items()], "page_id LONG, url STRING, html STRING")
    files = write_archives(pages.repartition(3), str(scratch / "archives"))
    found = {r.page_id: r for r in read_archives(files, range_bytes=150).collect()}
    assert len(found) == len(html)
    for i, text in html.items():
        first = 4 if i in (5, 6) else None
        assert (found[i].refers_to, found[i].record_type) == (first, "revisit" if first else "response")
        assert found[i].payload_bytes == len((text or "").encode())
        assert first or found[i].payload == (text or "").encode()
    assert read_archives(write_archives(pages.where("false"), str(scratch / "none"))).count() == 0


def test_records_inside_payloads_are_no_records():
    """Ranges that begin inside a payload which gzip stored as it is don't take an archived record for one of the file."""
    rnd = random.Random(5)
    mark = file_mark("00000000-made-up")
    inner = b"".join(record_bytes(page(90 + i, rnd.randbytes(900)), file_mark("another-file")) for i in range(4))
    data = b"".join(record_bytes(page(i, rnd.randbytes(700) + inner), mark) for i in range(10))
    assert read_mark(io.BytesIO(data)) == mark
    assert read_mark(io.BytesIO(inner[5:])) == read_mark(io.BytesIO(record_bytes(page(1, b"")))) == VERSION
    for step in (100, 700, 5000, len(data)):
        found = [
            parse_record(r)["page_id"] for at in range(0, len(data), step) for r in RangeReader(io.BytesIO(data), at, at + step, 512, mark)
        ]
        assert found == list(range(10))


def test_pages_without_an_id_and_repeated_ones(spark, scratch):
    same = "copy " * 40
    rows = [(None, "u", same), (None, "u", same), (2, "u", same), (2, "u", same), (3, "u", same), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id LONG, url STRING, html STRING")
    found = read_archives(write_archives(pages, str(scratch / "odd_pages"))).collect()
    assert sorted(((r.page_id or 0, r.record_type, r.refers_to) for r in found), key=str) == [
        *[(0, "response", None)] * 3, *[(2, "response", None)] * 2, (3, "revisit", 2),
    ]
