from __future__ import annotations

import re

from affinity.llm import secret_scan, urls
from tests.llm.sample import frame, rows

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"), ("a.b.org", "/x/y", "block")]


def judged(url):
    rest = url.partition("://")[2] if url else ""
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fit = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fit, key=lambda r: len(r[0] + r[1]), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_urls_equal_a_plain_search(spark):
    hosts = ["example.net", "EXAMPLE.net", "www.example.net", "badexample.net", "example.com", "sub.Example.COM", "x.org", "org", "a.b.org", "z.a.b.org", "", "net", "net.", "Éa.net"]
    tails = ["", "/", "/en", "/en/", "/en/a/b?x=/de/", "/de/#/", "/fr/x", "?q=1", "#/en/", "/x/yes", "/x/", "//en/", "/a\n/b"]
    links = [f"https://{h}{t}" for h in hosts for t in tails] + [None, "", "no scheme.net/en/", "http://", "a://b.net/://c.org/fr/", "x" * 3000 + "://net/" + "a/" * 3000]
    pages = spark.createDataFrame(list(enumerate(links)), "page_id long, url string")
    got = urls.judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string"))
    assert {r.page_id: tuple(r)[1:] for r in got.collect()} == {i: judged(u) for i, u in enumerate(links)}
    assert got.columns == ["page_id", "host", "path", "rule", "verdict"]
    empty = spark.createDataFrame([], "host string, path string, verdict string")
    assert {r.verdict for r in urls.judge_urls(pages, empty).collect()} == {"allow"}
    assert urls.judge_urls(pages.limit(0), spark.createDataFrame(RULES, "host string, path string, verdict string")).count() == 0


# All credentials below are made up for the test.
TEXTS = [
    "password = hunter22 and Token:'abc' then api_key=\"Zz9/+_.=-x\" é SECRET:  12345",
    "éé AKIA" + "A1" * 8 + " AKIAAKIA" + "B2" * 8 + "c AKIASHORT",
    "0123456789abcdef01234567 deadbeef " + "a" * 23 + "g" + "f" * 24 + " token=token=abcdefgh: x",
    "password:token: abcdefgh PassWord\"=\"" + "ab12" * 10,
    "Bearer " + "q1" * 12 + " ghp_" + "Xy3" * 12,
    "Bearer " + "copied" * 5,
]


def base(text):
    text = text or ""
    found = []
    for rank, (kind, pattern, least) in enumerate([
        ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
        ("access", r"AKIA[A-Z0-9]+", 20), ("hex", r"[0-9a-f]+", 24),
    ]):
        for m in re.finditer(pattern, text):
            if len(m[2] if kind == "assign" else m[0]) >= least:
                found.append((m.start(), rank, m.end(), kind))
    return [(s, e, k) for s, _, e, k in sorted(found)]


def test_certain_spans_and_ownership(spark):
    data = rows() + [(500 + i, t, None, f"repo{i}", *[None] * 4) for i, t in enumerate(TEXTS)]
    data += [(600 + i, TEXTS[5], None, f"repo{i}", *[None] * 4) for i in range(5)]
    found = secret_scan.find_secrets(frame(spark, data))
    got = {r.doc_id: r for r in found.collect()}
    assert len(got) == len(data)
    for doc_id, text, *_ in data:
        assert sorted((s.start, s.end, s.kind) for s in got[doc_id].certain) == sorted(base(text))
    assert sorted(s.kind for s in got[504].likely) == ["bearer", "prefixed"]
    assert got[505].likely == [] and got[601].likely == []
    assert secret_scan.find_secrets(frame(spark, [])).count() == 0


def test_copies_within_one_source_are_examples(spark):
    """One value in eleven documents of a source, one in ten, one often in a single text."""
    often, rare, once = ("Bearer " + c * 30 for c in "xyz")
    texts = [often] * 11 + [rare] * 10 + [" ".join([once] * 12)]
    data = [(i, t, None, "forge", *[None] * 4) for i, t in enumerate(texts)]
    got = {r.doc_id: len(r.likely) for r in secret_scan.find_secrets(frame(spark, data)).collect()}
    assert got == {i: 0 if i < 11 else 1 if i < 21 else 12 for i in range(22)}


def test_masked_texts(spark):
    data = [(i, t, *[None] * 6) for i, t in enumerate([*TEXTS[:2], None, "", "plain"])]
    got = {r.doc_id: r.text for r in secret_scan.mask_secrets(frame(spark, data)).collect()}
    assert got == {0: "[secret] and Token:'abc' then [secret]\" é SECRET:  12345", 1: "éé [secret] [secret]c AKIASHORT", 2: None, 3: "", 4: "plain"}
