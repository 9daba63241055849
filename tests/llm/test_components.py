"""Connected components of graphs with hubs, against a plain search."""

import random

from chanalytics.llm import components as graph


def plain_components(links):
    name = {node: node for link in links for node in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(name[a], name[b])
            changed |= name[a] != least or name[b] != least
            name[a] = name[b] = least
    return name


def test_components_with_and_without_hubs(spark, monkeypatch):
    rng = random.Random(3)
    star = [(5000, k) for k in range(5001, 5400)] + [(k, 4999) for k in range(5100, 5300)]
    chain = [(k, k + 1) for k in range(100, 140)]
    others = [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)]
    links = star + chain + others + [(7, 7), (5000, 5001)]
    want = plain_components([link for link in links if link[0] != link[1]])
    table = spark.createDataFrame(links, "a bigint, b bigint")
    for hub_links in (50, 1):
        monkeypatch.setattr(graph, "HUB_LINKS", hub_links)
        rows = graph.components(table).collect()
        assert len(rows) == len(want) and dict(map(tuple, rows)) == want


def test_no_links(spark):
    assert graph.components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
