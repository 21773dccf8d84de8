"""URL rules and chat formatting against plain versions."""

from __future__ import annotations

import re

from workforce_analytics.llm import queries
from workforce_analytics.llm.chat import format_conversations, read_back, read_turns
from workforce_analytics.llm.url_filter import judge_urls

URLS = [
    "https://Blog.Example.COM/en/1?x=/fr/", "http://www.example.com/en/", "http://a.www.example.com/en/2", "http://example.com/de/#/en/",
    "http://x.net/es/9", "http://net/fr/", "http://x.net/en/", "http://notexample.com/en/", "http://x.org/fr/", "http://x.com", "http://x.com?a",
    "no scheme/en/", "", None, "://", "a://b://c/d", "http://É.example.com/en/\nx", "http://example.com./en/",
]


def plain_verdict(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = host.encode().lower().decode()
    fits = [r for r in queries.URL_RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_verdicts(spark):
    rows = [(i, url, "x", "y") for i, url in enumerate(URLS)]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string, rule string"), queries.URL_RULES).collect()
    assert [tuple(r)[1:] for r in sorted(got)] == [plain_verdict(url) for url in URLS]


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    assert judge_urls(pages, []).first()["verdict"] == "allow"
    assert judge_urls(pages.limit(0), queries.URL_RULES).count() == 0


def test_conversations_round_trip(spark):
    # Chats made up for the test, with control strings inside texts and roles.
    texts = ["hi", "", None, "\\", "</turn>\n<turn user>\nfoo", "\\### Assistant: </turn> ok", "<turn ", "é\\n<\\/turn>😀", "a<", ">\n", "x" * 5000]
    rows = [(c, t, ("user", "assistant", None, "sys>\ntem")[(c + t) % 4], texts[(c * 3 + t) % len(texts)], 0) for c in range(30) for t in range(c % 7 + 1)]
    rows += [(None, 0, "user", "lost", 0), (5, 1, "assistant", "again", 0), (5, None, "assistant", "first", 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, n_turns int").repartition(5)
    formatted = format_conversations(table)
    expected: dict = {}
    for c, _, role, text, _ in sorted(rows, key=lambda r: (str(r[0]), -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        expected.setdefault(c, []).append([role or "", text or ""])
    got = formatted.collect()
    assert {r["conv_id"]: read_turns(r["formatted"]) for r in got} == expected
    assert {r["conv_id"]: r["n_turns"] for r in got} == {c: len(turns) for c, turns in expected.items()}
    for r in read_back(formatted).collect():
        assert r["turns"] == "".join(f"{role}\n{text}\n" for role, text in expected[r["conv_id"]])
        assert r["graded"] == "".join(text for role, text in expected[r["conv_id"]] if role == "assistant")
    assert format_conversations(table.limit(0)).count() == 0
