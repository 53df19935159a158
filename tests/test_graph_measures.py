"""Triangles, page rank and settling rounds against plain computations on small graphs."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from line_tables import write_tables
from quern.operators import ranking
from quern.operators.triangles import ahead, neighbours
from quern.plans import graph
from quern.storage import stored


def random_lines(seed, n=60):
    rng = random.Random(seed)
    lines = [",".join(map(str, [v, *(rng.randrange(n + 10) for _ in range(rng.choice([0, 1, 2, 4])))])) for v in range(0, n, 2)]
    return [*lines, "1," + ",".join(map(str, range(n))), "7", "7,8,8,7", ",,", "x,1", ""]  # 1 is a hub


def parsed(lines):
    declared, edges = set(), set()
    for line in lines:
        tokens = [t.strip() for t in line.split(",") if t.strip()]
        if tokens and all(t.lstrip("-").isdigit() for t in tokens):
            declared.add(int(tokens[0]))
            edges |= {(int(tokens[0]), int(t)) for t in tokens[1:]}
    return declared, edges


@pytest.fixture(params=[1, 2])
def case(request, spark, tmp_path):
    lines = random_lines(request.param) + ["1000,1001", "1001,1002", "1002,1003", "1003", "2000"]
    return write_tables(tmp_path, spark, {"adjacency_lines": [("graph/a.txt", t) for t in lines]}), *parsed(lines)


def test_triangles(spark, case):
    data, _, edges = case
    near = {}
    for a, b in edges:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    want = {v: sum(b in near[a] for a, b in itertools.combinations(near[v], 2)) for v in near}
    got = {r["id"]: r["triangles"] for r in graph.graph_triangles(spark, data).collect()}
    assert got == {v: n for v, n in want.items() if n}


def test_a_hub_has_few_vertices_ahead(spark):
    edges = spark.createDataFrame([(0, v) for v in range(1, 2000)] + [(v, v + 1) for v in range(1, 1999)], "src bigint, dst bigint")
    assert ahead(neighbours(edges)).groupBy("u").count().agg({"count": "max"}).first()[0] <= 3


def test_page_rank_is_within_its_error(spark, case):
    data, declared, edges = case
    ids = sorted(declared | {v for e in edges for v in e})
    at = {v: i for i, v in enumerate(ids)}
    n, links = len(ids), np.zeros((len(ids), len(ids)))
    for a, b in edges:
        links[at[b], at[a]] = 1
    out = links.sum(0)
    moves = np.where(out > 0, links / np.maximum(out, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))
    got = {r["id"]: r["rank"] for r in graph.graph_page_rank(spark, data).collect()}
    assert sorted(got) == ids
    assert np.abs([got[v] / exact[at[v]] - 1 for v in ids]).max() <= 0.001
    assert sum(got.values()) == pytest.approx(1)


def test_page_rank_needs_few_rounds(spark, tmp_path, monkeypatch):
    rng, rounds = random.Random(3), []
    pairs = {(a, b) for a in range(1, 400) for b in (a // 2, rng.randrange(400)) if a != b}
    edges = spark.createDataFrame(sorted(pairs | {(b, a) for a, b in pairs}), "src bigint, dst bigint")
    monkeypatch.setattr(ranking, "stored", lambda df, job: rounds.append(job) or stored(df, job))
    ranking.page_rank(spark.range(400), edges)
    assert len(rounds) < 25


def test_component_diameters(spark, case):
    data, declared, edges = case
    follow, both = {}, {}
    for a, b in edges:
        follow.setdefault(a, set()).add(b)
        both.setdefault(a, set()).add(b)
        both.setdefault(b, set()).add(a)

    def reached(start, links):
        far, edge = {start: 0}, [start]
        while edge:
            edge = [w for v in edge for w in links.get(v, ()) if w not in far and far.setdefault(w, far[v] + 1)]
        return far

    labels = {}
    for v in sorted(declared, reverse=True):
        labels |= {w: far for w, far in reached(v, follow).items()}
    want = {}
    for v in declared:
        component = reached(v, both)
        want[min(c for c in component if c in declared)] = max(labels.get(c, 0) for c in component)
    assert {r["label"]: r["rounds"] for r in graph.graph_component_diameters(spark, data).collect()} == want


def test_rounds_reach_vertices_without_a_line(spark, tmp_path):
    lines = ["5,6", "6,7", "7,8", "2,6", "30"]
    data = write_tables(tmp_path, spark, {"adjacency_lines": [("graph/a.txt", t) for t in lines]})
    assert {r["label"]: r["rounds"] for r in graph.graph_component_diameters(spark, data).collect()} == {2: 3, 30: 0}
