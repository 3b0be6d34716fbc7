"""URL rules and vector search on small made-up tables."""

import numpy as np

from marketlens.llm.jobs import HOST_RULES
from marketlens.llm.url_filters import judge_urls, unwanted_words
from marketlens.llm.vector_search import top_inner_products


def test_longest_host_rule_decides(spark):
    cases = {
        "http://A.Example.NET/en/1": ("example.net/en/", "allow"),
        "http://example.net/fr/1": ("net/", "block"),
        "https://notexample.com/de/1": (None, "allow"),
        "https://m.example.com/de/1?x": ("example.com/de/", "block"),
        "http://a.org/fr/": ("org/fr/", "allow"),
        "http://net": (None, "allow"),
        "no scheme": (None, "allow"),
        "": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    rows = judge_urls(pages, [*HOST_RULES, *unwanted_words()]).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in rows] == list(cases.values())


def test_search_equals_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = draw.integers(-9, 9, (300, 8)) * draw.integers(1, 20, (300, 1))
    vectors[50:60] = vectors[40]  # ties
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, vector array<int>")
    found = top_inner_products(table, table.filter("vec_id % 20 = 0"), 7).collect()
    expected = []
    for q in range(0, 300, 20):
        scores = vectors @ vectors[q]
        best = [k for k in np.lexsort((np.arange(300), -scores)) if k != q][:7]
        expected += [(q, rank, k, scores[k]) for rank, k in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == expected
    assert top_inner_products(table.limit(0), table.limit(0)).count() == 0
