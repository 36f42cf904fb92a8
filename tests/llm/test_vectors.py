"""Near-duplicate embeddings and components against brute force."""

import random

import numpy as np

from starmart.llm.components import components
from starmart.llm.near_vectors import near_vectors


def smallest_reachable(nodes, links):
    lowest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    links = [(k, k + 1) for k in range(300)] + [(500, k) for k in range(501, 600)] + [(rng.randint(700, 900), rng.randint(700, 900)) for _ in range(120)]
    rng.shuffle(links)
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert found == smallest_reachable(linked, [(a, b) for a, b in links if a != b])


def test_links_match_brute_force(spark):
    rng = np.random.RandomState(2)
    centres = rng.normal(size=(30, 12))
    points = np.concatenate([centres[rng.randint(0, 30, 400)] + rng.normal(size=(400, 12)) * 0.12, np.repeat(centres[:1], 5, axis=0)])
    rows = [(k, [float(x) for x in p], k % 2, "x") for k, p in enumerate(points)]
    odd = [(900, None, 0), (901, [0.0] * 12, 0), (902, [1.0, None] * 6, 0), (903, rows[0][1], None), (904, [float("nan")] * 12, 0), (905, [1.0], 0), (906, [], 0)]
    table = spark.createDataFrame([*rows, rows[3], *((*r, "x") for r in odd), (None, rows[0][1], 0, "x")], "vec_id long, embedding array<double>, label int, raw string")
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    links = [(a, b) for a in range(len(rows)) for b in range(a) if a % 2 == b % 2 and unit[a] @ unit[b] >= 0.98]
    lowest = smallest_reachable(range(len(rows)), links)
    expected = {k: (sum(k in link for link in links), lowest[k]) for k in range(len(rows))} | {r[0]: (0, r[0]) for r in odd} | {None: (0, None)}
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(table).collect()}
    assert len(links) > 100 and found == expected
    assert near_vectors(table.limit(0)).count() == 0
