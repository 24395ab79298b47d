"""URL rules, and rules mined from labelled URLs."""

from __future__ import annotations

import random
from itertools import combinations

from schoolpulse.llm.url_filter import filter_urls, match_block_rules, mine_block_rules

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
CASES = [
    ("http://A.Example.NET/en/1?x=/de/", "a.example.net", "/en/1", "example.net/en/", "allow"),
    ("https://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
    ("https://badexample.com/de/1", "badexample.com", "/de/1", None, "allow"),
    ("https://x.example.com/de/#/fr/", "x.example.com", "/de/", "example.com/de/", "block"),
    ("ftp://my.org/fr/a://b/", "my.org", "/fr/a://b/", "org/fr/", "allow"),
    ("http://some.net", "some.net", "", None, "allow"),
    ("http://some.net?q=/", "some.net", "", None, "allow"),
    ("no-scheme.net/en/", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
]


def pages(spark, urls):
    return spark.createDataFrame([(i, u, "<p>", 0) for i, u in enumerate(urls)],
                                 "page_id long, url string, html string, words int").repartition(3)


def test_host_rules(spark):
    none = spark.createDataFrame([], "page_id long, unwanted boolean")
    out = {r["page_id"]: r for r in filter_urls(pages(spark, [c[0] for c in CASES]), none, RULES).collect()}
    for i, (_, *want) in enumerate(CASES):
        assert [out[i][c] for c in ("host", "path", "rule", "verdict")] == want
    assert filter_urls(pages(spark, CASES[:0]), none, RULES).count() == 0


def test_mined_word_combinations(spark):
    """``win`` and ``casino`` are harmless apart and unwanted together, in labelled and other pages."""
    urls = [f"http://{host}.example.com/{path}/{i}" for i in range(30)
            for host, path in (("casino", "win"), ("casino", "guide"), ("lottery", "win"), ("news", "today"))]
    labels = [(i, "casino.example.com/win" in u) for i, u in enumerate(urls[:80])] + [(None, True), (9999, True), (5, None)]
    labels = spark.createDataFrame(labels, "page_id long, unwanted boolean")
    out = filter_urls(pages(spark, [*urls, "http://win.org/casino"]), labels, {}).collect()
    assert len(out) == len(urls) + 1
    blocked = {r["page_id"] for r in out if r["verdict"] == "block"}
    assert {i for i, u in enumerate(urls) if "casino.example.com/win" in u} == blocked - {len(urls)}


def test_few_unwanted_pages_of_a_large_table(spark):
    """A host, and two words together, that mark three pages each among thousands."""
    urls = [f"http://site{i % 40}.example.com/{('news', 'shop', 'help')[i % 3]}/{i}" for i in range(4000)]
    unwanted = [i % 50 == 0 for i in range(4000)]
    for url, label, n in (("http://poker.example.com/news", True, 3), ("http://casino.example.com/win", True, 3),
                          ("http://casino.example.com/guide", False, 7), ("http://lottery.example.com/win", False, 7)):
        urls += [f"{url}/{i}" for i in range(n)]
        unwanted += [label] * n
    labels = spark.createDataFrame(list(enumerate(unwanted)), "page_id long, unwanted boolean")
    new = ["http://poker.example.com/help/1", "http://casino.example.com/news/win", "http://casino.example.com/help"]
    out = {r["page_id"]: r["verdict"] for r in filter_urls(pages(spark, urls + new), labels, {}).collect()}
    assert {i for i in range(4000, len(urls)) if out[i] == "block"} == set(range(4000, 4006))
    assert [out[len(urls) + i] for i in range(3)] == ["block", "block", "allow"]


def test_all_pairs(spark):
    """Rules of one and two words are those that brute force finds, whatever share of the pages they have."""
    urls = [frozenset({f"a{i % 7}", f"b{i % 11}", f"c{i * i % 13}", "com"}) for i in range(300)]
    unwanted = [i % 77 in (3, 5) or i % 7 == i % 11 == 2 or i % 13 == 4 and i % 3 == 0 for i in range(300)]

    def telling(words):
        labels = [bad for url, bad in zip(urls, unwanted) if words <= url]
        return sum(labels) >= 2 and sum(labels) / len(labels) >= max(0.6, 1.5 * sum(unwanted) / 300)

    known = sorted(frozenset.union(*urls))
    single = {w for w in known if telling({w})}
    pairs = {p for p in combinations([w for w in known if w not in single], 2) if telling(set(p))}
    labelled = spark.createDataFrame([(sorted(u), bad) for u, bad in zip(urls, unwanted)], "words array<string>, unwanted boolean")
    rules = {tuple(r["words"]) for r in mine_block_rules(labelled).collect()}
    assert pairs and {r for r in rules if len(r) < 3} == pairs | {(w,) for w in single}


def test_combinations_of_all_sizes(spark):
    """The best confidence for every URL is that of brute force over all subsets, wherever their words rank."""
    rng = random.Random(5)
    urls = [frozenset(rng.sample([f"w{i}" for i in range(13)], 10)) for _ in range(120)]
    unwanted = [{"w1", "w4", "w7"} <= u and not {"w2", "w5"} <= u or rng.random() < 0.1 for u in urls]
    sizes, limit = [], max(0.6, 1.5 * sum(unwanted) / len(urls))

    def best(url):
        found = {}
        for size in range(1, len(url) + 1):
            for words in combinations(sorted(url), size):
                labels = [bad for other, bad in zip(urls, unwanted) if other.issuperset(words)]
                if sum(labels) >= 4 and sum(labels) / len(labels) >= limit:
                    found.setdefault(sum(labels) / len(labels), size)
        sizes.append(found[max(found)] if found else 0)
        return max(found, default=None)

    labelled = spark.createDataFrame([(sorted(u), bad) for u, bad in zip(urls, unwanted)], "words array<string>, unwanted boolean")
    out = match_block_rules(labelled, mine_block_rules(labelled, min_pages=4)).collect()
    want = {tuple(sorted(u)): best(u) for u in set(urls[:40])}
    got = {tuple(r["words"]): r["confidence"] for r in out}
    assert {u: got.get(u) for u in want} == want and max(sizes) > 3


def test_unwanted_pages_with_many_common_words(spark):
    """Two pages share 30 words, which other pages hold too, so no word is a rule alone; subsets aren't listed."""
    shared = [f"word{i}" for i in range(30)]
    rows = [(shared, True)] * 2 + [(shared[i : i + 3], False) for i in range(28)] * 2 + [(["news"], False)] * 200
    rules = mine_block_rules(spark.createDataFrame(rows, "words array<string>, unwanted boolean")).collect()
    assert 0 < len(rules) < 1000
    assert ["word0", "word9"] in [r["words"] for r in rules]
