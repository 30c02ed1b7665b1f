"""Graph algorithms against brute force on a small made-up route network."""

import math
import random
from collections import Counter, deque
from itertools import combinations

import numpy as np
import pytest

from flightlens.operators import network
from flightlens.operators.communities import communities

# (origin, dest) pairs: a chain, a cycle, a dangling airport, a self loop,
# a lower-case variant on its own, and a flight with an unknown end.
ROUTES = [("AAA", "BBB"), ("BBB", "CCC"), ("CCC", "AAA"), ("CCC", "DDD"), ("AAA", "BBB"),
          ("EEE", "FFF"), ("FFF", "EEE"), ("GGG", "GGG"), ("aaa", "HHH"), ("III", None)]


@pytest.fixture(scope="module")
def flights(spark):
    return spark.createDataFrame(ROUTES, "origin string, dest string")


def _nodes():
    return sorted({a for pair in ROUTES for a in pair if a is not None})


def test_fewest_legs_matches_bfs(flights):
    adj = {}
    for a, b in ROUTES:
        if a and b and a != b:
            adj.setdefault(a, set()).add(b)
    expected = {}
    for src in _nodes():
        seen, queue = {src: 0}, deque([src])
        while queue:
            u = queue.popleft()
            for v in adj.get(u, ()):
                if v not in seen:
                    seen[v] = seen[u] + 1
                    queue.append(v)
        expected.update({(src, dst): d for dst, d in seen.items() if dst != src})
    got = {(r.from_airport, r.to_airport): r.legs for r in network.fewest_legs(flights).collect()}
    assert got == expected


def test_components(flights):
    got = {r.airport: (r.component, r.component_size)
           for r in network.components(flights).collect()}
    assert got["DDD"] == ("AAA", 4) and got["BBB"] == ("AAA", 4)
    assert got["FFF"] == ("EEE", 2)
    assert got["GGG"] == ("GGG", 1) and got["III"] == ("III", 1)
    assert got["aaa"] == ("HHH", 2)


def test_hub_rank_matches_power_iteration(flights):
    nodes = _nodes()
    idx = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in ROUTES:
        if a and b and a != b:
            w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += s[i] * w[i] / out[i]
        s = 0.15 / n + 0.85 * (flow + s[out == 0].sum() / n)
    rows = network.hub_rank(flights).collect()
    got = {r.airport: r.score for r in rows}
    for a, i in idx.items():
        assert got[a] == pytest.approx(s[i], abs=1e-9)
    assert sum(got.values()) == pytest.approx(1.0)
    ranks = [r.airport for r in sorted(rows, key=lambda r: r.rank)]
    assert ranks == sorted(nodes, key=lambda a: (-s[idx[a]], a))


def merged_groups(pairs):
    """Groups after merging, round by round, those that gain most from each other for their sizes."""
    weight = Counter(frozenset(p) for p in pairs if None not in p and p[0] != p[1])
    groups, total = {a: {a} for p in pairs for a in p if a is not None}, 2 * sum(weight.values())
    while True:
        ends = {g: sum(w * len(pair & held) for pair, w in weight.items()) for g, held in groups.items()}
        gains = {(g, h): total * sum(w for pair, w in weight.items() if pair & groups[g] and pair & groups[h]) - ends[g] * ends[h]
                 for g, h in combinations(sorted(groups), 2)}
        ranked = sorted((-gain / math.sqrt(ends[pair[0]] * ends[pair[1]]), pair) for pair, gain in gains.items() if gain > 0)
        best = {g: next((pair for _, pair in ranked if g in pair), None) for g in groups}
        mergers = {pair for pair in best.values() if pair and best[pair[0]] == best[pair[1]] == pair}
        if not mergers:
            return groups
        for low, high in mergers:
            groups[low] |= groups.pop(high)


def test_communities_match_plain_merging(spark, flights):
    pick = random.Random(5)
    regions = [[f"{r}{i:02}" for i in range(9)] for r in "NSW"]
    dense = [tuple(pick.sample(region, 2)) for region in regions for _ in range(150)]
    bridges = [(pick.choice(regions[i]), pick.choice(regions[i - 1])) for i in range(3) for _ in range(12)]
    for pairs in (ROUTES, dense + bridges):
        expected = {a: (g, len(held)) for g, held in merged_groups(pairs).items() for a in held}
        rows = communities(spark.createDataFrame(pairs, "origin string, dest string")).collect()
        assert {r.airport: (r.community, r.community_size) for r in rows} == expected
        for r in rows:
            own = [p for p in pairs if r.airport in p and None not in p and p[0] != p[1]]
            inside = sum(expected[a][0] == expected[b][0] for a, b in own)
            assert r.inside_share == (pytest.approx(inside / len(own)) if own else None)
    # Three regions with dense traffic of their own are found as they are.
    assert {r.community for r in rows} == {"N00", "S00", "W00"}
    assert communities(flights.limit(0)).count() == 0
