"""URL verdicts, filter audits and source divergences against brute force, on small made-up rows."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tablelens.llm.filter_audit import audit_filters, text_filters
from tablelens.llm.source_divergence import price_pair, shares, source_divergences
from tablelens.llm.url_verdicts import PAGE_RULES, judge_urls


def _address(url: str | None) -> tuple[str, str]:
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    return (re.sub("[A-Z]", lambda x: x[0].lower(), found[1]), found[2]) if found else ("", "")


def _rule(host: str, path: str) -> tuple[str | None, str | None]:
    fits = [(len(rule), action, rule) for action, rule in PAGE_RULES for name, folder in [rule.split("/", 1)]
            if (host == name or host.endswith("." + name)) and path.startswith("/" + folder)]
    return max(fits)[1:] if fits else (None, None)


def _urls(n: int, seed: int) -> list[tuple[str, int]]:
    """Made-up URLs; bad ones have long numbers and many parameters."""
    draw, urls = random.Random(seed), []
    for i in range(n):
        word = lambda: "".join(draw.choices("abcdefgh", k=draw.randint(3, 9)))
        bad = i % 2
        query = "?" + "&".join(f"{word()}={draw.randint(0, 10**9)}" for _ in range(draw.randint(3, 6))) if bad else draw.choice(["", "?page=2"])
        urls.append((f"https://{word()}.example.org/{word()}/{word()}{query}", bad))
    return urls


def test_url_verdicts(spark):
    odd = [None, "", "no address", "http://", "http://com", "HTTP://COM/", "https://WWW.Example.COM/en/1", "http://example.com/en/?x", "http://a.example.com/en/",
           "http://badexample.com/en/", "x://net/es/#a", "http://a.net/fr", "http://a.b.net/fr/\n://com/", "ftp://É.com/é?/en/", "http://a.com:80/en/", "a" * 50_000]
    unseen = _urls(200, 2)
    rows = [(i, url, "own", "own") for i, url in enumerate([*odd, *odd, *(url for url, _ in unseen)])]
    pages = spark.createDataFrame(rows, "page_id long, url string, features string, score string").repartition(3)
    labelled = spark.createDataFrame([*_urls(600, 1), (None, 1), ("http://a.org", None)], "url string, blocked int")
    judged = judge_urls(pages, PAGE_RULES, labelled)
    assert judged.columns == ["page_id", "url", "features", "host", "path", "rule", "score", "verdict"]
    got = {r.page_id: r for r in judged.collect()}
    assert len(got) == len(rows)
    for i, url, _, _ in rows:
        action, rule = _rule(*_address(url))
        assert (got[i].host, got[i].path, got[i].rule) == (*_address(url), rule) and got[i].features == "own"
        assert got[i].verdict == (action or ("block" if got[i].score >= 0.5 else "allow"))
    learnt = [(got[i + 2 * len(odd)].verdict == "block") == bad for i, (_, bad) in enumerate(unseen)]
    assert np.mean(learnt) > 0.95
    harmless = labelled.where("blocked = 0")
    nothing = judge_urls(pages, PAGE_RULES, harmless).where("rule is null").select("verdict").distinct()
    assert [r.verdict for r in nothing.collect()] == ["allow"] and judge_urls(pages.limit(0), PAGE_RULES, harmless).isEmpty()


def _audited_texts() -> list[tuple]:
    """Made-up documents of every kind that the filters tell apart, with copies, repeated rows and nulls."""
    draw, rows = random.Random(3), []
    for i in range(150):
        words = [f"w{draw.randint(0, draw.choice([30, 3000]))}" for _ in range(draw.choice([5, 49, 50, 90]))]
        if draw.random() < 0.3:
            words = [x.upper() for x in words]
        if draw.random() < 0.3:
            words[0] = "$5"
        rows.append((i, " \t".join(words) if i % 3 else draw.choice(rows or [(0, "é")])[1], draw.choice(["a", "b", "", None])))
    return [*rows, *rows[:5], (None, rows[9][1], "a"), (None, None, "c"), (900, None, "c"), (901, "", "a"), (902, " \n", "a")]


def test_filter_audit(spark):
    rows, draw = _audited_texts(), random.Random(5)
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 150, 2)] + [(None, 1, 1), (4, 1, 0)]
    good, toxic = {i for i, x, _ in labels if x and i is not None}, {i for i, _, x in labels if x and i is not None}
    failed = defaultdict(list)
    for i, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = [len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 bool(re.search("[#$%&*|]", text)), i is not None and any(j is not None and j < i and (other or "") == text for j, other, _ in rows)]
        failed[source or ""].append(("".join(x for x, bad in zip("ABCDE", tests) if bad), i in good, i in toxic))
    want, orders = {}, ["".join(x) for x in itertools.permutations("ABCDE")]
    for part, docs in failed.items():
        total = Counter()
        for order in orders:
            left = docs
            for step, x in enumerate(order, 1):
                gone = [d for d in left if x in d[0]]
                left = [d for d in left if x not in d[0]]
                total[x] += len(gone)
                want[part, order, step] = [len(left), len(gone), sum(x in d[0] for d in docs) - len(gone), sum(d[0] == x for d in docs),
                                           sum(d[1] for d in gone), sum(d[2] for d in gone)]
        for order in orders:
            for step, x in enumerate(order, 1):
                want[part, order, step].append(total[x])
    docs = spark.createDataFrame([(*row, "own") for row in rows], "doc_id long, text string, source string, digest string").repartition(4)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = audit_filters(docs, marks, text_filters())
    assert {tuple(r)[:3]: list(r)[3:] for r in got.collect()} == want and got.count() == 600 * len(failed)
    assert audit_filters(docs.limit(0), marks, text_filters()).count() == 0


def _divergences(rows: list[tuple]) -> set[tuple]:
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    out = set()
    for lang, docs in held.items():
        kept = [x for x, n in docs.items() if n >= 3]
        groups = {source: {x: c[x] for x in kept} for (own, source), c in counts.items() if own == lang}
        both = {x: sum(g[x] for g in groups.values()) for x in kept}
        p = lambda g: {x: 1 + 10**9 * (n + 1) // (sum(g.values()) + len(kept)) for x, n in g.items()}
        f = lambda a, b: (a - b) ** 2 // b
        priced, all_ = {source: p(g) for source, g in groups.items()}, p(both)
        for source, g in groups.items():
            own = priced[source]
            pairs = [(-sum(f(own[x], other[x]) for x in kept), item.encode(), item) for item, other in priced.items() if item != source]
            terms = [(-f(own[x], all_[x]), x.encode(), x) for x in kept if g[x] and own[x] > all_[x]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                out |= {(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(values, 1)}
    return out


@pytest.mark.parametrize("words", [60, 3000])
def test_source_divergence(spark, words):
    draw = random.Random(words)
    names = [f"{draw.choice(['É', 'ab', 'Zo', '漢'])}{''.join(draw.choices('abcdeXY', k=4))}" for _ in range(words)]
    rows = [(draw.choice(["en", "de", None]), draw.choice(["s1", "s2", "S3", "", None]),
             draw.choice([" ", "-", "7"]).join(draw.choices(names[draw.choice([0, words // 3]):], k=draw.choice([1, 30, 300])))) for _ in range(150)]
    rows += [*rows[:3], ("fr", "s1", "one off"), ("fr", "s2", None), ("it", "s1", "x"), ("en", "s9", ""), ("en", "s8", "never seen elsewhere 123")]
    docs = spark.createDataFrame([(*row, "own") for row in rows], "lang string, source string, text string, term string").repartition(4)
    got = [tuple(r) for r in source_divergences(docs).collect()]
    assert len(got) == len(set(got)) and set(got) == _divergences(rows)
    assert source_divergences(docs.limit(0)).count() == 0


def test_shares_of_huge_counts():
    total = 9 * 10**13
    for n in (0, 1, 10**9, 7 * 10**13 + 123, total - 1):
        assert shares(n, total) == 1 + 10**9 * (n + 1) // total
    side = lambda ids: (np.array(ids), np.array([10**13] * len(ids)), total)
    assert price_pair(side([1, 5]), side([]), 9)[0] == 2 * ((int(shares(10**13, total)) - 1) ** 2)
