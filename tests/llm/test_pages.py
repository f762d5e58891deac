"""Web archives survive a round trip; URL verdicts follow rules, then labelled templates."""

import base64
import hashlib
import io
import random
from urllib.parse import urlsplit

from marketlens.llm import url_templates, warc

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("block", "com", "/de/")]


def test_archives_round_trip(spark, scratch):
    html = ["<p>a</p>", "", None, "<p>a</p>", "x\r\n\r\nWARC/1.1\r\n\r\ny", "é" * 9, "<p>a</p>", "long " * 90_000]
    rows = [(i, f"http://h/{i}\r\nX: y" if i else None, h, "z") for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3)
    warc.write(warc.captures(pages, "page_id", "url", "html"), scratch + "/w")
    got = {int(r.metadata.fields["id"]): r for r in warc.assemble(warc.read(spark, scratch + "/w")).collect()}
    assert len(got) == len(rows)
    first = {}
    for i, h in enumerate(html):
        body, r = (h or "").encode(), got[i]
        assert r.response.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert int(r.response.fields["content-length"]) == len(body)
        assert r.request.concurrent_to == r.record_id
        if body in first:
            assert (r.response.type, r.metadata.fields["refers-to"]) == ("revisit", str(first[body]))
        else:
            assert (r.response.type, bytes(r.response.payload)) == ("response", body)
        first.setdefault(body, i)


def test_records_are_read_one_by_one():
    record = lambda kind, body: f"WARC/1.1\r\nWARC-Type: {kind}\r\nContent-Length: {len(body)}\r\n\r\n{body}\r\n\r\n".encode()
    whole = record("warcinfo", "a: b\r\n") + record("resource", "") + record("resource", "\r\n\r\nx")
    assert [r["type"] for r in warc.parse(io.BytesIO(whole))] == ["warcinfo", "resource", "resource"]
    assert [r["fields"] for r in warc.parse(io.BytesIO(whole + b"WARC/1.1\r\nWARC-Ty"))][0] == [("a", "b")]
    assert list(warc.parse(io.BytesIO(b""))) == []


def test_no_pages(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write(warc.captures(pages, "page_id", "url", "html"), scratch + "/w")
    assert warc.assemble(warc.read(spark, scratch + "/w")).count() == 0


def test_repeated_and_missing_ids(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "a"), (1, "u", "a"), (None, None, "a")], "page_id long, url string, html string")
    warc.write(warc.captures(pages, "page_id", "url", "html"), scratch + "/w")
    assert warc.assemble(warc.read(spark, scratch + "/w")).count() == 3


def test_verdicts(spark):
    urls = [None, "", "no scheme", "http://A.Example.org/es/1?x", "https://example.org/en/12#t", "http://example.org/en/2",
            "http://notexample.org/es/", "http://x.com", "http://x.com?de/", "http://x.com/de/4", "a://b://c/d", "http://www.x.com/de/7.html"]
    urls += [f"http://x.com/de/{i}" for i in range(20)] + ["http://x.com/DE/5", "http://z.net/en/3"] + [f"http://y.org/en/{i}" for i in range(9)]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_templates.judge(pages, RULES).collect()}
    assert len(got) == len(urls)
    for i, u in enumerate(urls):
        rest = urlsplit(u[u.index("://") + 1:]) if u and "://" in u else None
        host, path = (rest.netloc.lower(), rest.path) if rest else ("", "")
        fits = [r for r in RULES if (host == r[1] or host.endswith("." + r[1])) and path.startswith(r[2])]
        best = max(fits, key=lambda r: len(r[1] + r[2]), default=None)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, best and best[1] + best[2]), u
        assert got[i].verdict == (best[0] if best else got[i].verdict) in ("allow", "block")
    by_url = {u: got[i].verdict for i, u in enumerate(urls)}
    assert by_url["http://x.com/DE/5"] == "block"  # under the template of blocked pages
    assert by_url["http://z.net/en/3"] == "allow"
    assert url_templates.judge(pages.limit(0), RULES).count() == 0


def plain_purities(rows):
    """Template and purity of each (host, path, verdict or None), by walking the tree node by node."""
    cut = {(h, p): tuple(s for s in p.lower().split("/") if s)[:url_templates.DEPTH] for h, p, _ in rows}
    found = {}

    def walk(host, members, level, template):
        groups = {}
        for path in members:
            if len(path) > level:
                groups.setdefault(path[level], []).append(path)
            else:
                found[host, path] = template
        size, all_ = (lambda m: sum(weight[host, p] for p in m)), sum(weight[host, p] for m in groups.values() for p in m)
        merged = {}
        for segment, some in groups.items():
            rare = len(groups) >= url_templates.MANY and size(some) * url_templates.MANY < all_
            merged.setdefault("*" if rare else segment, []).extend(some)
        for segment, some in merged.items():
            walk(host, some, level + 1, (*template, segment))

    weight = {}
    for h, p, _ in rows:
        weight[h, cut[h, p]] = weight.get((h, cut[h, p]), 0) + 1
    for host in {h for h, _, _ in rows}:
        walk(host, {p for h, p in weight if h == host}, 0, ())
    chain = lambda h, t: [("all", t[:k]) for k in range(len(t) + 1)] + [("site", *h.split(".")[-2:])] + [("host", h, t[:k]) for k in range(len(t) + 1)]
    labels = {}
    for h, p, verdict in rows:
        for node in chain(h, found[h, cut[h, p]]) if verdict else []:
            good, n = labels.get(node, (0, 0))
            labels[node] = good + (verdict == "allow"), n + 1
    out = {}
    for h, p, _ in rows:
        template = found[h, cut[h, p]]
        good, n = labels.get(("all", ()), (0, 0))
        purity = (good + 1) / (n + 2)
        for node in chain(h, template)[1:]:
            good, n = labels.get(node, (0, 0))
            if n and abs(good / n - purity) > url_templates.DIFFERS * (purity * (1 - purity) / n) ** 0.5:
                purity = (good + url_templates.PRIOR * purity) / (n + url_templates.PRIOR)
        out[h, p] = "/".join(template), purity
    return out


def test_templates_equal_a_plain_tree(spark):
    rng = random.Random(6)
    urls = [f"http://x.com/de/haus/{i}" for i in range(60)] + ["http://x.com/DE/haus/new", "http://x.com/DE/garten"]
    urls += [f"http://{h}/{rng.choice(['user', 'en', 'de'])}/{rng.randrange(200)}/{rng.choice(['photos', 'about'])}/{rng.randrange(90)}"
             for h in ("a.y.org", "b.y.org", "z.net") for _ in range(400)] + ["http://z.net/" + "a/" * 30, "http://z.net", None]
    rules = [("allow", "com", "/"), ("block", "x.com", "/de/haus/"), ("block", "a.y.org", "/user/1"), ("allow", "y.org", "/de/")]
    rows = url_templates.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    verdict = {r[1] + r[2]: r[0] for r in rules}
    want = plain_purities([(r.host, r.path, verdict.get(r.rule)) for r in rows])
    assert len(rows) == len(urls)
    for r in rows:
        assert r.template == want[r.host, r.path][0] and abs(r.purity - want[r.host, r.path][1]) < 1e-9, r
    assert {r.template for r in rows if r.host == "z.net"} >= {"user/*/photos/*", "user/*/about/*"}


def test_an_unlabelled_page_follows_its_nearest_labelled_branch(spark):
    urls = [f"http://x.com/de/haus/{i}" for i in range(60)] + [f"http://x.com/en/{i}" for i in range(200)] + ["http://x.com/DE/haus/new"]
    rules = [("allow", "x.com", "/en/"), ("block", "x.com", "/de/haus/")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    new = url_templates.judge(pages, rules).where("page_id = 260").first()
    assert (new.rule, new.verdict) == (None, "block")
