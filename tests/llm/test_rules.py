"""Text statistics, outliers and address verdicts, all made of column expressions."""

from __future__ import annotations

import random
import re
from collections import Counter

from tablelearn.llm.outliers import judge_statistics
from tablelearn.llm.url_filter import judge_urls
from tests.llm.corpora import prose

BLANK = "[^\x20\x09-\x0d]"


def counted(text):
    """Words, their characters, symbols, repeated lines and repeated words, one by one."""
    text = text or ""
    words = re.findall(BLANK + "+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(BLANK, x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_statistics_and_verdicts(spark):
    rng = random.Random(8)
    texts = {i: prose(rng, rng.randint(55, 200)) for i in range(700)}
    for i in range(0, 700, 50):
        texts[i] = " ".join(w + "%%%" for w in texts[i].split(" "))
    odd = {1000: None, 1001: "", 1002: "a b a b a b a", 1003: "x\u2003y  \x0b z\r\n\n \nz", 1004: "é😀 " * 60, 1005: "a\n\na\nb"}
    rows = [(i, t, None if i % 90 == 7 else "en", f"s{i % 2}", 5) for i, t in (texts | odd).items()]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, lang string, source string, distance int")
    found = judge_statistics(docs).collect()
    assert len(found) == len(rows) + 1
    for r in found:
        want = counted((texts | odd)[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, r.doc_id
        failed = want[0] < 50 or 100 * want[4] > 50 * want[0]
        assert r.base_failed == failed
        assert r.kept == (not failed and r.doc_id % 50 != 0), r
    assert judge_statistics(docs.limit(0)).count() == 0


def test_rules_decide_and_trees_judge_the_rest(spark):
    wanted = {
        "http://a.com/x": ("a.com", "/x", "com/", "allow"),
        "http://EXAMPLE.com/en/1?q=/es/": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "https://www.example.com/en/#top": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://x.net/es/1": ("x.net", "/es/1", "net/es/", "block"),
        "http://net/fr/": ("net", "/fr/", "net/fr/", "block"),
        "http://x.com": ("x.com", "", None, None),
        "x.com/en/": ("", "", None, None),
        "http://x.org/a://b.com/c": ("x.org", "/a://b.com/c", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    rng = random.Random(9)
    labelled = [(f"http://shop{i}.org/buy?a={i}&b=2&c=3", "block") for i in range(150)]
    labelled += [(f"http://news.org/{rng.choice('abc')}/page", "allow") for _ in range(150)] + [(None, "block")]
    urls = [*wanted, "http://shop999.org/buy?a=7&b=2&c=3", "http://news.org/b/page"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    taught = spark.createDataFrame(labelled, "url string, verdict string")
    found = {urls[r.page_id]: r for r in judge_urls(pages, taught).collect()}
    assert len(found) == len(urls)
    for url, (host, path, rule, verdict) in wanted.items():
        assert (found[url].host, found[url].path, found[url].rule) == (host, path, rule)
        assert found[url].verdict == (verdict or found[url].verdict) and found[url].verdict in ("allow", "block")
    assert [found[u].verdict for u in urls[-2:]] == ["block", "allow"]
    unlabelled = judge_urls(pages, taught.limit(0)).collect()
    assert {r.verdict for r in unlabelled if r.rule is None} == {"allow"}
    assert judge_urls(pages.limit(0), taught).count() == 0
