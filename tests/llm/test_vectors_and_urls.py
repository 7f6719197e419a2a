"""Vector links and URL rules against brute force."""

import numpy as np

from marketlens.llm.url_rules import judge_urls
from marketlens.llm.vector_links import near_duplicate_vectors


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 24))
    matrix = centres[rng.integers(0, 40, 300)] + rng.normal(scale=0.22, size=(300, 24))
    matrix[7] = matrix[5]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0, 2.0]]
    rows = [(k, v) for k, v in enumerate(matrix.tolist() + odd)]
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    component = np.arange(300)
    for _ in range(300):
        component = np.minimum(component, np.where(linked, component, 300).min(axis=1))
    assert [found[k].n_links for k in range(300)] == linked.sum(axis=1).tolist()
    assert [found[k].component_id for k in range(300)] == component.tolist()
    assert all(found[k].n_links == 0 and found[k].kept for k in range(300, 306))


def test_longest_url_rule_decides(spark):
    rules = spark.createDataFrame(
        [("org", "/", "allow"), ("example.org", "/es/", "block"), ("com", "/de/", "block")], "host string, path string, verdict string"
    )
    urls = [
        "https://a.Example.ORG/es/x?q", "https://example.org/en", "https://org", "https://notexample.com/de/", "https://x.com/d", None, "x", "https://",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert found == {
        0: ("a.example.org", "/es/x", "example.org/es/", "block"),
        1: ("example.org", "/en", "org/", "allow"),
        2: ("org", "", None, "allow"),
        3: ("notexample.com", "/de/", "com/de/", "block"),
        4: ("x.com", "/d", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("", "", None, "allow"),
    }
