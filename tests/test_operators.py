"""Operators checked against brute force on small data built here."""

from __future__ import annotations

import math
import random


from quern.operators.aggregates import approx_quantiles, linear_fit, lower_quantile
from quern.operators.blocks import add_blocks, block_text, tile, unpack
from quern.operators.joins import equi_join


def skewed_values(n=4000, seed=7):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        key = 1 if rng.random() < 0.4 else rng.randint(2, 30)
        rows.append((key, round(rng.uniform(-20, 100), rng.choice([0, 1, 2]))))
    rows += [(99, 5.0)] * 7 + [(100, -1.0)]
    return rows


def brute_lower_quantile(rows, q):
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    out = {}
    for k, vs in groups.items():
        vs.sort()
        out[k] = (len(vs), vs[max(1, math.ceil(q * len(vs))) - 1])
    return out


def test_lower_quantile_matches_brute_force_with_hot_key(spark):
    rows = skewed_values()
    df = spark.createDataFrame(rows, "key int, value double").repartition(5)
    for q in (0.5, 0.9, 0.01):
        got = {r["key"]: (r["count"], r["quantile"])
               for r in lower_quantile(df, ["key"], "value", q).collect()}
        assert got == brute_lower_quantile(rows, q)


def test_lower_quantile_independent_of_partitioning(spark):
    rows = skewed_values(1500, seed=3)
    df = spark.createDataFrame(rows, "key int, value double")
    a = sorted(lower_quantile(df.repartition(1), ["key"], "value", 0.5).collect())
    b = sorted(lower_quantile(df.repartition(13), ["key"], "value", 0.5).collect())
    assert a == b


def test_approx_quantiles_within_rank_error(spark):
    rows = skewed_values()
    df = spark.createDataFrame(rows, "key int, value double")
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    for r in approx_quantiles(df, ["key"], "value", {"p50": 0.5, "p90": 0.9}).collect():
        vs = sorted(groups[r["key"]])
        n = len(vs)
        assert r["count"] == n
        for name, q in (("p50", 0.5), ("p90", 0.9)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == r[name]]
            assert ranks, "the estimate must be a value of the group"
            assert min(abs(rank - target) for rank in ranks) <= 0.01 * n + 1


def test_linear_fit_recovers_line(spark):
    df = spark.createDataFrame([(float(x), 3.0 + 2.0 * x) for x in range(10)], "x double, y double")
    r = linear_fit(df, "x", "y").collect()[0]
    assert r["n"] == 10 and abs(r["intercept"] - 3.0) < 1e-9 and abs(r["slope"] - 2.0) < 1e-9


def test_equi_join_multiplicity_with_and_without_broadcast(spark):
    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "n")] + [(7, f"h{i}") for i in range(50)],
                                 "k int, l string")
    right = spark.createDataFrame([(1, "x"), (1, "y"), (1, "z"), (3, "w"), (None, "m"), (7, "q")],
                                  "k int, r string")
    plain = sorted(equi_join(left, right, "k").collect())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = sorted(equi_join(left, right, "k").collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plain == shuffled
    assert sum(1 for r in plain if r["k"] == 1) == 6
    assert sum(1 for r in plain if r["k"] == 7) == 50
    assert {r["k"] for r in plain} == {1, 7}


def cells(spark, rows):
    return spark.createDataFrame(rows, "i bigint, j bigint, v double")


def dense(blocks, rows, cols):
    return {(r["block_i"], r["block_j"]): list(r["data"]) for r in blocks.collect()}


def test_one_sided_and_padded_blocks(spark):
    m = tile(cells(spark, [(0, 0, 1.0)]), 2, 2)
    n = tile(cells(spark, [(2, 3, 4.0)]), 2, 2)
    got = dense(add_blocks(m, n, 2, 2), 2, 2)
    assert got == {(0, 0): [1.0, 0.0, 0.0, 0.0], (1, 1): [0.0, 4.0, 0.0, 0.0]}


def test_cancelling_cells_and_duplicates(spark):
    m = tile(cells(spark, [(0, 0, 1.0), (1, 1, 9.0), (1, 1, 2.0)]), 2, 2)
    n = tile(cells(spark, [(0, 0, -1.0)]), 2, 2)
    got = dense(add_blocks(m, n, 2, 2), 2, 2)
    assert got == {(0, 0): [0.0, 0.0, 0.0, 9.0]}
    assert all(math.copysign(1, x) == 1 for x in got[(0, 0)])


def test_tiling_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 40), rng.randint(0, 25), float(rng.randint(0, 9))) for _ in range(300)]
    for shape in ((8, 6), (5, 7), (1, 1)):
        r, c = shape
        got = {}
        for row in unpack(tile(cells(spark, rows), r, c), r, c).collect():
            got[(row["block_i"] * r + row["row"], row["block_j"] * c + row["col"])] = row["v"]
        expect = {}
        for i, j, v in rows:
            expect[(i, j)] = max(v, expect.get((i, j), float("-inf")))
        blocks = {(i // r, j // c) for i, j, _ in rows}
        assert len(got) == len(blocks) * r * c
        for (i, j), v in got.items():
            assert v == expect.get((i, j), 0.0)


def test_block_text_format(spark):
    blocks = spark.createDataFrame([(0, 0, [0.0625, 1234.5])], "block_i bigint, block_j bigint, data array<double>")
    text = block_text(blocks, 1, 2).collect()[0]["text"]
    assert text == "0\t0\t\n\t0.063\t1234.500\n\n"
    blocks = spark.createDataFrame([(1, 2, [1.0, -2.0, 0.0, 3.25])], "block_i bigint, block_j bigint, data array<double>")
    assert block_text(blocks, 2, 2).collect()[0]["text"] == "1\t2\t\n\t1.000\t-2.000\n\t0.000\t3.250\n\n"


def test_fixed3_rendering(spark):
    from quern.functions.render import fixed3
    xs = [0.0625, 1234.5, -2.0, 0.0, -0.0, -0.0005, 0.0 + 12.345 + 0.005, 7.0, 1e40]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(fixed3("x")).collect()]
    assert got[:-1] == ["0.063", "1234.500", "-2.000", "0.000", "-0.000", "-0.001", "12.350",
                        "7.000"]
    assert got[-1].endswith(".000") and len(got[-1]) == 45


def test_fixed3_rounds_the_exact_value(spark):
    from decimal import ROUND_HALF_UP, Decimal
    from quern.functions.render import fixed3
    xs = [s * (k + d / 10_000) for s in (1, -1) for k in (0, 1, 2, 77, 4095, 123_456_789) for d in range(5, 10_000, 490)]
    xs += [s * (2.0 ** p + d / 8192) for s in (1, -1) for p in (39, 40, 45, 52, 62) for d in range(0, 8192, 511)]
    xs += [600_000_000_000.0005, 2.0 ** 39 + 0.9998]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    want = [str(Decimal(x).quantize(Decimal("0.001"), ROUND_HALF_UP)) for x in xs]
    assert [r[0] for r in df.select(fixed3("x")).collect()] == want
    assert {"1.000", "-1.000"} <= set(want)  # 1.0005 lies just below the half-way point


def test_duplicate_cell_order_by_and_many_way_sum(spark):
    from quern.operators.blocks import sum_blocks
    listed = spark.createDataFrame([(0, 0, 9.0, 1), (0, 0, 2.0, 2)], "i bigint, j bigint, v double, n int")
    assert dense(tile(listed, 1, 1), 1, 1) == {(0, 0): [9.0]}
    assert dense(tile(listed, 1, 1, order_by="n"), 1, 1) == {(0, 0): [2.0]}
    a = tile(cells(spark, [(0, 0, 1.0)]), 2, 2)
    b = tile(cells(spark, [(0, 1, 2.0), (3, 3, 5.0)]), 2, 2)
    c = tile(cells(spark, [(0, 0, -1.0)]), 2, 2)
    assert dense(sum_blocks([a, b, c], 2, 2), 2, 2) == dense(add_blocks(add_blocks(a, b, 2, 2), c, 2, 2), 2, 2)


def test_negative_or_null_index_raises(spark):
    import pytest
    for rows in ([(-1, 0, 1.0)], [(None, 0, 1.0)], [(0, 0, None)]):
        with pytest.raises(Exception):
            tile(cells(spark, rows), 2, 2).collect()


def test_medians_do_not_depend_on_shuffle_reuse(spark):
    from quern.operators.aggregates import lower_quantile
    df = spark.range(20_000).selectExpr("id % 601 as k", "(id * 7919) % 1009 as v")
    found = []
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        try:
            found.append(sorted(map(tuple, lower_quantile(df, ["k"], "v", 0.5).collect())))
        finally:
            spark.conf.unset("spark.sql.exchange.reuse")
    assert found[0] == found[1]
    assert len(found[0]) == 601


def test_undeclared_targets_are_counted_before_the_join(spark, data_root):
    from quern.plans.graph import graph_undeclared_vertices
    plan = graph_undeclared_vertices(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    joined = plan.split("Join LeftAnti")[1]
    assert "listed_by" in joined.split("Relation")[1]  # the join reads stored counts, not links
