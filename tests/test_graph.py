"""Label propagation semantics on small graphs built here."""

from __future__ import annotations

from line_tables import write_tables
from quern.operators.labels import final_labels
from quern.plans import graph


def run_sizes(spark, tmp_path, lines, fn=graph.graph_group_sizes, **kw):
    data = write_tables(tmp_path, spark, {"adjacency_lines": [("graph/a.txt", t) for t in lines]})
    return sorted(tuple(r) for r in fn(spark, data, out_dir=str(tmp_path / "out"), **kw).collect())


def path_graph(n):
    lines = []
    for v in range(n):
        links = [str(u) for u in (v - 1, v + 1) if 0 <= u < n]
        lines.append(",".join([str(v)] + links))
    return lines


def test_round_limit_on_a_path(spark, tmp_path):
    assert run_sizes(spark, tmp_path, path_graph(8)) == [(0, 6), (1, 1), (2, 1)]


def test_converged_on_a_path(spark, tmp_path):
    assert run_sizes(spark, tmp_path, path_graph(8), graph.graph_components_converged) == [(0, 8)]


def test_direction_is_kept(spark, tmp_path):
    assert run_sizes(spark, tmp_path, ["1", "2,1"]) == [(1, 1), (2, 1)]


def test_undeclared_vertex_takes_but_never_gives(spark, tmp_path):
    assert run_sizes(spark, tmp_path, ["5,1"]) == [(5, 2)]


def test_repeated_vertex_lists_are_merged(spark, tmp_path):
    assert run_sizes(spark, tmp_path, ["1,2", "1,3"]) == [(1, 3)]


def test_symmetric_components(spark, tmp_path):
    lines = ["3,4", "5,4", "9", "10,20"]
    got = run_sizes(spark, tmp_path, lines, graph.graph_components_symmetric)
    assert got == [(3, 3), (9, 1), (10, 2)]


def test_round_changes_trace(spark, tmp_path):
    got = run_sizes(spark, tmp_path, ["1,2", "2,3", "3"], graph.graph_round_changes)
    # Round 1: 2 and 3 get lower labels; round 2: 3 gets 1; round 3: nothing.
    assert got == [(1, 2), (2, 1), (3, 0)]


def test_a_round_stores_only_what_it_changed(spark, tmp_path):
    lines = path_graph(6) + [str(v) for v in range(100, 200)]
    data = write_tables(tmp_path, spark, {"adjacency_lines": [("graph/a.txt", t) for t in lines]})
    state_dir, last = graph.labels_after(spark, data, str(tmp_path / "out"), rounds=None)
    written = [spark.read.parquet(f"{state_dir}/round={r}").count() for r in range(last + 1)]
    assert written[0] >= 105 and max(written[1:]) <= 6 and written[-1] == 0


def test_resume_equals_uninterrupted(spark, tmp_path):
    lines = path_graph(12) + ["100,101", "101,102", "102,103"]
    whole = run_sizes(spark, tmp_path / "a", lines)
    resumed = run_sizes(spark, tmp_path / "b", lines, graph.graph_group_sizes_resume, stop_after=3)
    assert whole == resumed


def test_labels_never_rise_and_sizes_sum(spark, tmp_path):
    lines = path_graph(9) + ["50,3", "51,50", "4,51"]
    data = write_tables(tmp_path, spark, {"adjacency_lines": [("graph/a.txt", t) for t in lines]})
    state_dir, last = graph.labels_after(spark, data, str(tmp_path / "out"), rounds=5)
    prev = None
    for r in range(last + 1):
        cur = {row["id"]: row["label"] for row in final_labels(spark, state_dir, r).collect()}
        if prev:
            assert all(cur[v] <= label for v, label in prev.items())
        prev = cur
    sizes = graph.group_sizes(final_labels(spark, state_dir, last)).collect()
    assert sum(r["size"] for r in sizes) == len(prev)


def brute_components(lines):
    declared, edges = set(), []
    for text in lines:
        ids = [int(t) for t in text.split(",") if t.strip()]
        declared.add(ids[0])
        edges += [(ids[0], d) for d in ids[1:]]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for v in declared:
        find(v)
    for a, b in edges:
        parent[find(a)] = find(b)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    sizes = {}
    for members in groups.values():
        label = min(v for v in members if v in declared)
        sizes[label] = len(members)
    return sorted(sizes.items())


def test_star_contraction_matches_union_find(spark, tmp_path):
    import random
    rng = random.Random(11)
    lines = []
    for v in range(0, 120, 2):
        links = {rng.randrange(0, 160) for _ in range(rng.choice([0, 1, 1, 2, 3]))}
        if rng.random() < 0.1:
            links.add(v)
        lines.append(",".join(str(x) for x in [v, *sorted(links)]))
    lines += [f"{k},{k + 1}" for k in range(200, 260)]
    got = run_sizes(spark, tmp_path, lines, graph.graph_components_symmetric)
    assert got == brute_components(lines)
