"""Graph jobs: group sizes after minimum-label propagation, and diagnostics.

Every job parses the adjacency text once into a stored edge table, then
runs rounds over stored state (see ``quern.operators.labels``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.operators.components import component_labels
from quern.operators.labels import (
    edges_of, final_labels, group_sizes, merge_adjacency, propagate, round_changes,
    seed_labels, store_round, symmetric,
)
from quern.operators.ranking import page_rank
from quern.operators.triangles import triangle_counts
from quern.session import line_table, run_dir
from quern.sinks.text import write_lines
from quern.sources.adjacency import adjacency_lines_accepted, adjacency_rejects, classify_adjacency
from quern.sources.lines import read_line_table
from quern.sources.policy import require_accepted
from quern.storage import store, stored

TABLE = "adjacency_lines"
ROUNDS = 5


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjacency_lines_accepted(read_line_table(spark, line_table(data_dir, TABLE)))


def graph_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per declared vertex: ``id, links`` (distinct, ascending)."""
    return merge_adjacency(_accepted(spark, data_dir))


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listed links ``src, dst``."""
    return edges_of(_accepted(spark, data_dir))


def adjacency_rejects_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines: ``path, line_no, line``."""
    return adjacency_rejects(read_line_table(spark, line_table(data_dir, TABLE)))


def graph_seed_labels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Round-0 state, stored as the round-0 table: ``id, label``."""
    out_dir = out_dir or run_dir(spark, "graph_seed_labels")
    store_round(seed_labels(_accepted(spark, data_dir)), f"{out_dir}/labels", 0)
    return final_labels(spark, f"{out_dir}/labels", 0)


def _prepare(spark: SparkSession, data_dir: str | DataFrame, out_dir: str,
             undirected: bool = False):
    """Store the accepted declarations' ids and the edge table once; return both.

    ``data_dir`` is a data folder or an adjacency line table.
    """
    if isinstance(data_dir, DataFrame):
        accepted = adjacency_lines_accepted(data_dir)
    else:
        accepted = _accepted(spark, data_dir)
    edges = edges_of(accepted)
    if undirected:
        edges = symmetric(edges)
    store(edges, f"{out_dir}/edges", once=True)
    store(accepted.select("id").distinct(), f"{out_dir}/declared", once=True)
    return (spark.read.parquet(f"{out_dir}/declared"), spark.read.parquet(f"{out_dir}/edges"))


def labels_after(spark: SparkSession, data_dir: str | DataFrame, out_dir: str,
                 rounds: int | None = ROUNDS,
                 undirected: bool = False, stop_after: int | None = None) -> tuple[str, int]:
    """Run (or resume) propagation under ``out_dir``; return the state folder and last round."""
    from quern import storage
    if storage.committed(spark, f"{out_dir}/edges") and storage.committed(
            spark, f"{out_dir}/declared"):
        declared = spark.read.parquet(f"{out_dir}/declared")
        edges = spark.read.parquet(f"{out_dir}/edges")
    else:
        declared, edges = _prepare(spark, data_dir, out_dir, undirected)
    state_dir = f"{out_dir}/labels"
    last = propagate(spark, declared, edges, state_dir, rounds, stop_after)
    return state_dir, last


def graph_first_round(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labels after one round: ``id, label``."""
    out_dir = out_dir or run_dir(spark, "graph_first_round")
    state_dir, last = labels_after(spark, data_dir, out_dir, rounds=1)
    return final_labels(spark, state_dir, last)


def graph_labels_after_rounds(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Labels after exactly five rounds, each round stored: ``id, label``."""
    out_dir = out_dir or run_dir(spark, "graph_labels_after_rounds")
    state_dir, last = labels_after(spark, data_dir, out_dir, rounds=ROUNDS)
    return final_labels(spark, state_dir, last)


def _sizes_text(sizes: DataFrame) -> DataFrame:
    return sizes.select("label", F.concat(F.col("label").cast("string"), F.lit("\t"),
                                          F.col("size").cast("string")).alias("line"))


def _write_sizes(spark: SparkSession, state_dir: str, last: int, out_dir: str) -> DataFrame:
    sizes = spark.read.parquet(store(group_sizes(final_labels(spark, state_dir, last)),
                                     f"{out_dir}/sizes/rounds={last}", once=True))
    write_lines(_sizes_text(sizes), f"{out_dir}/text", order_by=["label"])
    return sizes


def group_sizes_job(spark: SparkSession, lines: DataFrame, out_dir: str,
                    rounds: int = ROUNDS, strict: bool = False) -> DataFrame:
    """The graph job over any adjacency line table (stored, or raw text).

    Writes rejects (``rejects/``), the edges, the labels of every round
    (``labels/round=r``), the sizes and the ``label TAB size`` text by label;
    after a stop, a rerun with the same ``out_dir`` resumes after the last
    stored round. A finished job's text is never replaced.
    Returns ``label, size``. With ``strict``, a rejected line stops the job
    before it writes anything.
    """
    if strict:
        require_accepted(classify_adjacency(lines))
    store(adjacency_rejects(lines), f"{out_dir}/rejects", once=True)
    state_dir, last = labels_after(spark, lines, out_dir, rounds=rounds)
    return _write_sizes(spark, state_dir, last, out_dir)


def graph_group_sizes(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      strict: bool = False) -> DataFrame:
    """The whole graph job over the adjacency table of ``data_dir`` (see ``group_sizes_job``)."""
    out_dir = out_dir or run_dir(spark, "graph_group_sizes")
    return group_sizes_job(spark, read_line_table(spark, line_table(data_dir, TABLE)), out_dir, strict=strict)


def graph_group_sizes_resume(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             stop_after: int = 2) -> DataFrame:
    """The graph job stopped after round ``stop_after`` and started again.

    The second start finds the last stored round and runs only the rest;
    the result equals an uninterrupted run.
    """
    out_dir = out_dir or run_dir(spark, "graph_group_sizes_resume")
    labels_after(spark, data_dir, out_dir, rounds=ROUNDS, stop_after=stop_after)
    state_dir, last = labels_after(spark, data_dir, out_dir, rounds=ROUNDS)
    return _write_sizes(spark, state_dir, last, out_dir)


def graph_group_sizes_text(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """``label, line`` with line = ``label TAB size``; also written as text by label."""
    out_dir = out_dir or run_dir(spark, "graph_group_sizes_text")
    state_dir, last = labels_after(spark, data_dir, out_dir, rounds=ROUNDS)
    rows = _sizes_text(group_sizes(final_labels(spark, state_dir, last)))
    write_lines(rows, f"{out_dir}/text", order_by=["label"])
    return rows


def graph_components_converged(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Directed propagation run until no label changes: ``label, size``."""
    out_dir = out_dir or run_dir(spark, "graph_components_converged")
    state_dir, last = labels_after(spark, data_dir, out_dir, rounds=None)
    return group_sizes(final_labels(spark, state_dir, last))


def graph_components_symmetric(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Connected components with links taken both ways: ``label, size``.

    Uses star contraction, whose round count grows with the logarithm of
    the component size rather than with its longest path.
    """
    out_dir = out_dir or run_dir(spark, "graph_components_symmetric")
    from quern import storage
    if not (storage.committed(spark, f"{out_dir}/edges")
            and storage.committed(spark, f"{out_dir}/declared")):
        _prepare(spark, data_dir, out_dir)
    declared = spark.read.parquet(f"{out_dir}/declared")
    edges = spark.read.parquet(f"{out_dir}/edges")
    labels = component_labels(spark, declared, edges, f"{out_dir}/stars")
    return group_sizes(labels)


def graph_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many triangles each vertex belongs to, links taken both ways: ``id, triangles``."""
    return triangle_counts(graph_edges(spark, data_dir))


def graph_page_rank(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rank of every declared or linked vertex, within a thousandth of the exact one: ``id, rank``."""
    declared, edges = _prepare(spark, data_dir, out_dir or run_dir(spark, "graph_page_rank"))
    vertices = (declared.select("id").unionByName(edges.select(F.col("src").alias("id")))
                .unionByName(edges.select(F.col("dst").alias("id"))).distinct())
    return page_rank(vertices, edges)


def graph_component_diameters(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per connected component, the last round in which directed labels still change: ``label, rounds``.

    The greatest of them is the round limit with which the graph job settles every label.
    """
    out_dir = out_dir or run_dir(spark, "graph_component_diameters")
    state_dir, _ = labels_after(spark, data_dir, out_dir, rounds=None)
    declared, edges = spark.read.parquet(f"{out_dir}/declared"), spark.read.parquet(f"{out_dir}/edges")
    # A round stores just the labels that it changed.
    last = (spark.read.parquet(state_dir).where("round > 0").groupBy("id")
            .agg(F.max("round").cast("int").alias("last")))
    components = component_labels(spark, declared, edges, f"{out_dir}/stars")
    return components.join(last, "id", "left").groupBy("label").agg(
        F.max(F.coalesce("last", F.lit(0))).alias("rounds"))


def graph_round_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``round, changed`` for each round up to the first that changes nothing."""
    out_dir = out_dir or run_dir(spark, "graph_round_changes")
    state_dir, _ = labels_after(spark, data_dir, out_dir, rounds=None)
    return round_changes(spark, state_dir)


def graph_undeclared_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link targets with no line of their own: ``id, listed_by`` (distinct sources)."""
    accepted = _accepted(spark, data_dir)
    edges = edges_of(accepted)
    declared = accepted.select(F.col("id").alias("dst")).distinct()
    # Counted and stored first: the join meets one row for each target, however many list it
    # (the optimizer would move it below an aggregate that is not stored).
    listed = stored(edges.groupBy("dst").agg(F.count(F.lit(1)).alias("listed_by")), "listed-vertices")
    return listed.join(declared, "dst", "left_anti").select(F.col("dst").alias("id"), "listed_by")


def graph_repeated_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids heading two or more accepted lines: ``id, lines``."""
    return (_accepted(spark, data_dir).groupBy("id").agg(F.count(F.lit(1)).alias("lines"))
            .where(F.col("lines") >= 2))


def graph_one_way_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links ``src -> dst`` (src != dst) to a declared dst that does not link back."""
    accepted = _accepted(spark, data_dir)
    edges = edges_of(accepted)
    # Stored, so that Spark can split a target that many vertices link to.
    declared = stored(accepted.select(F.col("id").alias("dst")).distinct(), "declared-vertices")
    reverse = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return (edges.where(F.col("src") != F.col("dst"))
            .join(reverse, ["src", "dst"], "left_anti")
            .join(declared, "dst", "left_semi")
            .select("src", "dst"))


# Reference SQL (DuckDB) over the line table ``adjacency_lines``, used by the tests.
_GRAPH_PARSE_SQL = r"""
WITH tok AS (
  SELECT path, line_no, line,
         list_filter(list_transform(string_split(line, ','), lambda x: trim(x)), lambda x: x <> '') AS ts
  FROM adjacency_lines),
p AS (
  SELECT *, list_transform(ts, lambda x: CASE WHEN regexp_matches(x, '^[+-]?[0-9]+$')
                                         THEN TRY_CAST(x AS BIGINT) END) AS ids
  FROM tok WHERE len(ts) > 0),
acc AS (SELECT path, line_no, ids[1] AS id, ids[2:] AS links FROM p
        WHERE len(list_filter(ids, lambda x: x IS NULL)) = 0),
declared AS (SELECT DISTINCT id FROM acc),
edges AS (SELECT DISTINCT id AS src, unnest(links) AS dst FROM acc)
"""


def _rounds_sql(rounds: int) -> str:
    parts = ["l0 AS (SELECT id, id AS label FROM declared)"]
    for r in range(1, rounds + 1):
        parts.append(
            f"l{r} AS (SELECT id, min(label) AS label FROM ("
            f"SELECT id, label FROM l{r - 1} UNION ALL "
            f"SELECT e.dst AS id, l.label FROM l{r - 1} l JOIN edges e ON e.src = l.id) GROUP BY id)")
    return _GRAPH_PARSE_SQL + ", " + ",\n".join(parts) + "\n"


GRAPH_ADJACENCY_SQL = _GRAPH_PARSE_SQL + """
SELECT id, coalesce(list_sort(list(DISTINCT l) FILTER (WHERE l IS NOT NULL)), []) AS links
FROM (SELECT id, unnest(CASE WHEN len(links) = 0 THEN [NULL] ELSE links END) AS l FROM acc)
GROUP BY id"""

GRAPH_EDGES_SQL = _GRAPH_PARSE_SQL + "SELECT src, dst FROM edges"

GRAPH_SEED_LABELS_SQL = _GRAPH_PARSE_SQL + "SELECT id, id AS label FROM declared"

GRAPH_FIRST_ROUND_SQL = _rounds_sql(1) + "SELECT id, label FROM l1"

GRAPH_LABELS_AFTER_ROUNDS_SQL = _rounds_sql(ROUNDS) + f"SELECT id, label FROM l{ROUNDS}"

GRAPH_GROUP_SIZES_SQL = _rounds_sql(ROUNDS) + f"""
SELECT label, count(*) AS size FROM l{ROUNDS} GROUP BY label"""

GRAPH_GROUP_SIZES_TEXT_SQL = _rounds_sql(ROUNDS) + f"""
SELECT label, CAST(label AS VARCHAR) || chr(9) || CAST(count(*) AS VARCHAR) AS line
FROM l{ROUNDS} GROUP BY label"""

GRAPH_COMPONENTS_CONVERGED_SQL = _GRAPH_PARSE_SQL.replace("WITH tok", "WITH RECURSIVE tok") + """,
reach(root, id) AS (
  SELECT id, id FROM declared
  UNION
  SELECT r.root, e.dst FROM reach r JOIN edges e ON e.src = r.id)
SELECT label, count(*) AS size FROM (SELECT id, min(root) AS label FROM reach GROUP BY id)
GROUP BY label"""

GRAPH_COMPONENTS_SYMMETRIC_SQL = _GRAPH_PARSE_SQL.replace("WITH tok", "WITH RECURSIVE tok") + """,
und AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
reach(root, id) AS (
  SELECT id, id FROM declared
  UNION
  SELECT r.root, e.dst FROM reach r JOIN und e ON e.src = r.id)
SELECT label, count(*) AS size FROM (SELECT id, min(root) AS label FROM reach GROUP BY id)
GROUP BY label"""

GRAPH_UNDECLARED_VERTICES_SQL = _GRAPH_PARSE_SQL + """
SELECT dst AS id, count(*) AS listed_by FROM edges WHERE dst NOT IN (SELECT id FROM declared)
GROUP BY dst"""

GRAPH_REPEATED_VERTICES_SQL = _GRAPH_PARSE_SQL + """
SELECT id, count(*) AS lines FROM acc GROUP BY id HAVING count(*) >= 2"""

GRAPH_ONE_WAY_LINKS_SQL = _GRAPH_PARSE_SQL + """
SELECT e.src, e.dst FROM edges e
WHERE e.src <> e.dst AND e.dst IN (SELECT id FROM declared)
  AND NOT EXISTS (SELECT 1 FROM edges r WHERE r.src = e.dst AND r.dst = e.src)"""

ADJACENCY_REJECTS_SQL = _GRAPH_PARSE_SQL + """
SELECT path, line_no, line FROM p WHERE len(list_filter(ids, lambda x: x IS NULL)) > 0"""

GRAPH_TRIANGLES_SQL = _GRAPH_PARSE_SQL + """,
n AS (SELECT DISTINCT src AS a, dst AS b FROM edges WHERE src <> dst
      UNION SELECT dst, src FROM edges WHERE src <> dst)
SELECT x.a AS id, count(*) AS triangles
FROM n x JOIN n y ON x.a = y.a AND x.b < y.b JOIN n z ON z.a = x.b AND z.b = y.b
GROUP BY x.a"""
