"""Thread roots and depths against walking the reply chains directly."""

import random

from chanalytics.operators.threads import thread_roots


def _walk(edges):
    parent = {k: p for k, p in edges.items() if p is not None and p in edges}
    out = {}
    for k in edges:
        seen, node, depth = set(), k, 0
        while node in parent and node not in seen:
            seen.add(node)
            node, depth = parent[node], depth + 1
        out[k] = (None, None) if node in parent else (node, depth)
    return out


def test_roots_and_depths_match_walking(spark):
    rng = random.Random(21)
    edges = {}
    for ch in ("a", "b"):
        for i in range(1, 400):
            # Made up for the test: replies to earlier posts, a long chain, a cycle, a dangling parent.
            edges[(ch, i)] = (ch, rng.randint(1, i - 1)) if i > 1 and rng.random() < 0.6 else None
        for i in range(400, 460):
            edges[(ch, i)] = (ch, i - 1)
    edges[("a", 900)], edges[("a", 901)] = ("a", 901), ("a", 900)
    edges[("b", 950)] = ("b", 99999)
    rows = [(ch, i, p[1] if p else None) for (ch, i), p in edges.items()]
    rows.append(("a", 5, edges[("a", 5)][1] if edges[("a", 5)] else None))
    df = spark.createDataFrame(rows, "channel_name string, message_id long, reply_to_msg_id long")
    got = {(r["channel"], r["id"]): ((r["channel"], r["root"]) if r["root"] is not None else None, r["depth"])
           for r in thread_roots(df).collect()}
    want = {k: (v[0], v[1]) for k, v in _walk(edges).items()}
    assert got == want
