"""Whole component jobs: adjacency text or edge tables in, stored labels and sizes out.

* :func:`bounded_components_job` - five label rounds along directed edges, each
  round stored under ``f0`` ... ``f5`` and read back by the next; a rerun resumes
  from the last complete round.  Sizes are written as ``label<TAB>size``.
* :func:`declared_components_job` - the same labels counted over input lines,
  written as ``(label,size)``.
* :func:`edge_superstep_components_job` - vertex-centric supersteps over the edge
  list, written as ``label   size``.
* :func:`converged_components_job` - true components (contraction), written
  as ``label<TAB>size``; fails rather than return unconverged labels.
* :func:`edge_components_job` - labels and sizes of an edge-table graph stored as
  Parquet tables.
* :func:`incremental_components` - a stored label table kept current batch by batch.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histograph.operators import components as CC
from histograph.operators.merges import component_merges
from histograph.plans import graph_reports as R
from histograph.plans.sql_parts import COMPONENTS_RECURSIVE
from histograph.session import materialize, work_dir
from histograph.sources import adjacency as A
from histograph.sources.label_history import LabelHistory
from histograph.sources.sinks import write_component_sizes
from histograph.sources.store import VersionedTable
from histograph.sources.tables import read_table

ROUNDS = 5


class RoundSnapshots:
    """Per-round label state under ``<path>/f<round>``, with a marker per finished round."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.markers = VersionedTable(spark, f"{self.path}/_rounds")

    def folder(self, r: int) -> str:
        return f"{self.path}/f{r}"

    def last_complete(self) -> int | None:
        return self.markers.last_version()

    def store(self, state: DataFrame, r: int) -> DataFrame:
        state.write.mode("overwrite").parquet(self.folder(r))
        self.markers.commit(self.spark.createDataFrame([(r,)], "round int"), r)
        return self.read(r)

    def read(self, r: int) -> DataFrame:
        return self.spark.read.parquet(self.folder(r))


def bounded_rounds(adj: DataFrame, snapshots: RoundSnapshots, rounds: int = ROUNDS) -> DataFrame:
    """Run (or resume) the bounded labelling, storing every round; returns the last state.

    State rows are ``(vid, label, changed)``.  Round 0 holds the declared vertices
    with their own ids.  Each later round reads the previous round's folder, sends
    labels only from vertices that changed along the distinct directed edges, and
    keeps the minimum; ids reached only as neighbours join the state when first
    reached, so an id without a line never offers its own id.
    """
    edges = A.directed_edges(adj).persist()
    done = snapshots.last_complete()
    done = None if done is None else min(done, rounds)
    if done is None:
        state = snapshots.store(
            A.declared_vertices(adj).select("vid", F.col("vid").alias("label"), F.lit(True).alias("changed")), 0
        )
        done = 0
    else:
        state = snapshots.read(done)
    for r in range(done + 1, rounds + 1):
        active = state.where("changed").select(F.col("vid").alias("src"), F.col("label").alias("msg"))
        messages = edges.join(active, "src").select(F.col("dst").alias("vid"), "msg")
        # one partially aggregated group-by over old labels and messages, no join
        merged = (
            state.select("vid", "label", F.lit(None).cast("bigint").alias("msg"))
            .union(messages.select("vid", F.lit(None).cast("bigint").alias("label"), "msg"))
            .groupBy("vid")
            .agg(F.min("label").alias("label"), F.min("msg").alias("msg"))
        )
        new_label = F.least("label", "msg")
        state = snapshots.store(
            merged.select(
                "vid",
                new_label.alias("label"),
                (F.col("label").isNull() | (F.col("msg") < F.col("label"))).alias("changed"),
            ),
            r,
        )
    edges.unpersist()
    return state.select("vid", "label")


def bounded_components_job(spark: SparkSession, lines: DataFrame, job_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Sizes after bounded rounds, in a new folder under ``<job_dir>/sizes`` for each run.

    A run in the folder of one that stopped goes on after its last complete round.  A
    sizes folder is complete when Spark has put its ``_SUCCESS`` file there.
    """
    adj = materialize(A.read_adjacency(lines), "adjacency").df
    labels = bounded_rounds(adj, RoundSnapshots(spark, f"{job_dir}/state"), rounds)
    output = f"{job_dir}/sizes/{uuid.uuid4().hex}"
    write_component_sizes(CC.component_sizes(labels), output, "tsv")
    return spark.read.csv(output, sep="\t", schema="label BIGINT, size BIGINT")


def components_bounded_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bounded_components_job(spark, read_table(spark, data_dir, "adjacency_lines"), work_dir(spark, "bounded-job"))


COMPONENTS_BOUNDED_JOB_SQL = f"WITH {R.BOUNDED_CTE} SELECT label, count(*) AS size FROM l{ROUNDS} GROUP BY label"


def graph_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored round of the bounded labelling as ``(round, vid, label)``."""
    snapshots = RoundSnapshots(spark, work_dir(spark, "graph-snapshot"))
    bounded_rounds(R.stored_adjacency(spark, data_dir), snapshots, ROUNDS)
    out = None
    for r in range(ROUNDS + 1):
        part = snapshots.read(r).select(F.lit(r).alias("round"), "vid", "label")
        out = part if out is None else out.union(part)
    return out


GRAPH_SNAPSHOT_SQL = f"""
WITH {R.BOUNDED_CTE}
{" UNION ALL ".join(f"SELECT {r} AS round, vid, label FROM l{r}" for r in range(ROUNDS + 1))}
"""


def declared_components_job(spark: SparkSession, lines: DataFrame, output: str, rounds: int = ROUNDS) -> DataFrame:
    adj = materialize(A.read_adjacency(lines), "adjacency").df
    labels = R.bounded_adjacency_labels(adj, rounds)
    per_line = adj.select("vid").join(labels, "vid")
    sizes = CC.component_sizes(per_line)
    write_component_sizes(sizes, output, "tuple")
    return sizes


def components_declared_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "declared-job")
    declared_components_job(spark, read_table(spark, data_dir, "adjacency_lines"), out)
    text = spark.read.text(out)
    parts = F.split(F.regexp_replace("value", r"[()]", ""), ",")
    return text.select(parts[0].cast("bigint").alias("label"), parts[1].cast("bigint").alias("size"))


COMPONENTS_DECLARED_JOB_SQL = f"""
WITH {R.BOUNDED_CTE}
SELECT l{ROUNDS}.label, count(*) AS size FROM adjacency a JOIN l{ROUNDS} USING (vid) GROUP BY l{ROUNDS}.label
"""


def edge_superstep_components_job(spark: SparkSession, lines: DataFrame, output: str, rounds: int = ROUNDS) -> DataFrame:
    labels = R.edges_min_labels(materialize(A.read_adjacency(lines), "adjacency").df, rounds)
    sizes = CC.component_sizes(labels)
    write_component_sizes(sizes, output, "spaced")
    return sizes


def components_from_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "from-edges-job")
    edge_superstep_components_job(spark, read_table(spark, data_dir, "adjacency_lines"), out)
    parts = F.split("value", " +")
    return spark.read.text(out).select(parts[0].cast("bigint").alias("label"), parts[1].cast("bigint").alias("size"))


COMPONENTS_FROM_EDGES_JOB_SQL = f"WITH {R.FROM_EDGES_CTE} SELECT label, count(*) AS size FROM l{ROUNDS} GROUP BY label"


def converged_components_job(spark: SparkSession, lines: DataFrame, output: str, max_iter: int = 100) -> DataFrame:
    adj = materialize(A.read_adjacency(lines), "adjacency").df
    labels = CC.connected_components(A.adjacency_to_edges(adj), A.adjacency_vertices(adj), max_iter=max_iter)
    sizes = CC.component_sizes(labels)
    write_component_sizes(sizes, output, "tsv")
    return sizes


def connected_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "converged-job")
    converged_components_job(spark, read_table(spark, data_dir, "adjacency_lines"), out)
    return spark.read.csv(out, sep="\t", schema="label BIGINT, size BIGINT")


CONNECTED_COMPONENTS_JOB_SQL = f"WITH RECURSIVE {R.ADJ_CONVERGED_CTE} SELECT label, count(*) AS size FROM comp GROUP BY label"


def store_edge_components(edges: DataFrame, vertices: DataFrame | None, job_dir: str) -> DataFrame:
    """Write ``labels`` (vid, label) and ``sizes`` (label, size) tables; return the labels."""
    spark = edges.sparkSession
    labels = CC.connected_components(edges, vertices)
    labels.write.mode("overwrite").parquet(f"{job_dir}/labels")
    stored = spark.read.parquet(f"{job_dir}/labels")
    CC.component_sizes(stored).write.mode("overwrite").parquet(f"{job_dir}/sizes")
    return stored


def edge_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_edge_components(R.edge_table(spark, data_dir), R.vertex_table(spark, data_dir), work_dir(spark, "edge-components"))


EDGE_COMPONENTS_JOB_SQL = R.EDGE_COMPONENTS_SQL


def lineitem_bipartite_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.lineitem_bipartite_components(spark, data_dir)


# --- incremental maintenance -------------------------------------------------------------


def changed_labels(labels: DataFrame, vertices: DataFrame | None, edges: DataFrame | None) -> DataFrame:
    """``vid`` and ``label`` of the vertices that are new or get a lower label through ``vertices`` and undirected ``edges``.

    Stored components are already connected, so only the graph of *labels* joined by
    the new edges needs solving: each new edge is mapped to the current labels of its
    ends (an unseen end stands for itself), components of that small graph give each
    touched label its new, smaller label, and a join finds the affected vertices.
    """
    spark = labels.sparkSession
    edges = spark.createDataFrame([], "src long, dst long") if edges is None else edges.select("src", "dst")
    seen = CC.edge_vertices(edges, vertices).join(labels, "vid", "left")
    seen = materialize(seen.select("vid", F.coalesce("label", "vid").alias("label"), F.isnull("label").alias("fresh")), "touched-labels").df
    ends = [seen.select(F.col("vid").alias(end), F.col("label").alias(name)) for end, name in (("src", "a"), ("dst", "b"))]
    contracted = edges.join(ends[0], "src").join(ends[1], "dst").select("a", "b")
    remap = CC.connected_components(contracted, src="a", dst="b").where("vid <> label")
    remap = materialize(remap.select(F.col("vid").alias("label"), F.col("label").alias("lower")), "lowered-labels").df
    moved = labels.join(remap, "label").select("vid", F.col("lower").alias("label"))
    fresh = seen.where("fresh").join(remap, "label", "left").select("vid", F.coalesce("lower", "label").alias("label"))
    return moved.union(fresh)


def arrival_days(edges: DataFrame, order: str = "edge_id", ts: str = "created_at") -> DataFrame:
    """Tag each edge row with the UTC day during which it arrived.

    Rows arrive in ``order``; a day's batch starts at the first row created that day.
    A late row (created days before its neighbours in arrival order) belongs to the
    batch of the latest day already started when it arrives.  The per-day start
    table has one row per calendar day, so it is small at any input size.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))
    tagged = edges.withColumn("_day", day)
    starts = tagged.groupBy("_day").agg(F.min(order).alias("_first")).orderBy("_first").collect()
    firsts, days, latest = [], [], None
    for d, first in starts:
        latest = d if latest is None or d > latest else latest
        firsts.append(first)
        days.append(latest)
    if not firsts:
        return tagged.withColumn("batch_day", F.col("_day")).drop("_day")
    idx = F.size(F.filter(F.array(*[F.lit(f) for f in firsts]), lambda x: x <= F.col(order)))
    day_arr = F.array(*[F.lit(d) for d in days])
    return tagged.withColumn("batch_day", F.element_at(day_arr, F.greatest(idx, F.lit(1)))).drop("_day")


def changes_by_day(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """``batch_day``, ``vid`` and ``label``: what each day's batch of ``edges`` changes in ``labels``, for all days at once.

    As in :func:`changed_labels`, only the graph of labels is solved.  The merges of its components tell on which day a label is
    lost, and to which other one.  That one may be lost on a later day, so labels are followed from day to day.
    """
    spark = edges.sparkSession
    ends = edges.select("batch_day", F.explode(F.array("src", "dst")).alias("vid")).where("vid IS NOT NULL")
    seen = ends.groupBy("vid").agg(F.min("batch_day").alias("batch_day")).join(labels, "vid", "left")
    seen = seen.select("vid", "batch_day", F.coalesce("label", "vid").alias("label"), F.isnull("label").alias("fresh"))
    seen = materialize(seen, "touched-labels").df
    contracted = edges
    for end in ("src", "dst"):
        contracted = contracted.join(seen.select(F.col("vid").alias(end), F.col("label").alias(f"{end}_label")), end)
    contracted = contracted.select("batch_day", "edge_id", F.col("src_label").alias("src"), F.col("dst_label").alias("dst"))
    merges = component_merges(contracted, "batch_day", "edge_id")
    # a label may be lost and its successor too on one day, of which only the last label counts
    ends = [F.struct("batch_day", F.col(x).alias("id")).alias(end) for x, end in (("lost_label", "src"), ("kept_label", "dst"))]
    within = CC.connected_components(merges.select(*ends))
    lost = within.where("vid <> label").select("vid.batch_day", F.col("vid.id").alias("label"), F.col("label.id").alias("lower"))
    lost = materialize(lost, "lost-labels", {"n": F.count(F.lit(1))})
    falls, following = [lost.df], lost
    while following.metrics["n"]:
        later = lost.df.select("batch_day", F.col("label").alias("last"), F.col("lower").alias("next"))
        further = following.df.select("label", F.col("lower").alias("last")).join(later, "last").select("batch_day", "label", F.col("next").alias("lower"))
        following = materialize(further, "lost-labels", {"n": F.count(F.lit(1))})
        falls.append(following.df)
    falls = materialize(reduce(DataFrame.union, falls), "lowered-labels").df
    fresh = seen.where("fresh").select("batch_day", "vid", "label")
    everyone = labels.join(seen.select("vid"), "vid", "left_anti").select("vid", "label").union(seen.select("vid", "label"))
    moved = everyone.join(falls, "label").select("batch_day", "vid", F.col("lower").alias("label"))
    return moved.union(fresh.join(falls, ["batch_day", "label"], "left_anti").select("batch_day", "vid", "label"))


def incremental_components_job(
    spark: SparkSession, vertices: DataFrame, edges: DataFrame, store_path: str
) -> DataFrame:
    """Bring a stored label table up to date: new vertices first, then one batch per arrival day.

    Each batch merges its edges into the last committed labels and commits what changed as the next
    version; all versions stay readable.  Beside it, the highest ``edge_id`` merged so far is committed, so a later run
    merges only the edges that arrived since, and a run that stopped goes on where it
    was.  What changes on each of the days that wait is found for all of them together.
    """
    store = LabelHistory(spark, f"{store_path}/labels")
    merged = VersionedTable(spark, f"{store_path}/merged-edges", keep=2)

    last = max(store.versions(), default=None)
    upto = None if last is None else merged.read(last).first()[0]

    def commit(changes: DataFrame, upto: int | None) -> None:
        version = max(store.versions(), default=-1) + 1
        merged.commit(spark.range(0, 1, 1, 1).select(F.lit(upto).cast("long").alias("edge_id")), version)
        store.commit(changes, version)  # a version counts once its labels are committed

    unseen = vertices.where("vid IS NOT NULL").join(store.read(), "vid", "left_anti")
    if last is None or not unseen.isEmpty():
        commit(unseen.select("vid", F.col("vid").alias("label")).distinct(), upto)
    fresh = edges if upto is None else edges.where(F.col("edge_id") > upto)
    staged = materialize(arrival_days(fresh).select("edge_id", "src", "dst", "batch_day"), "staged-edges").df
    days = staged.groupBy("batch_day").agg(F.max("edge_id")).orderBy("batch_day").collect()
    if days:
        changes_path = f"{store_path}/staged-changes/{uuid.uuid4().hex}"
        changes_by_day(store.read(), staged).repartition("batch_day", F.pmod("vid", F.lit(8))).write.partitionBy("batch_day").parquet(changes_path)
        changes = spark.read.schema("vid long, label long, batch_day date").parquet(changes_path)
        for day, highest in days:
            commit(changes.where(F.col("batch_day") == F.lit(day)), highest)
    return store.read()


def incremental_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental_components_job(
        spark,
        R.vertex_table(spark, data_dir),
        read_table(spark, data_dir, "graph_edges").select("edge_id", "src", "dst", "created_at"),
        work_dir(spark, "incremental-components"),
    )


INCREMENTAL_COMPONENTS_SQL = R.EDGE_COMPONENTS_SQL


def label_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(vid, old_label, new_label)`` of the vertices in both label tables whose labels differ."""
    old = old.select("vid", F.col("label").alias("old_label"))
    return old.join(new.select("vid", F.col("label").alias("new_label")), "vid").where("old_label <> new_label")


def component_churn(
    spark: SparkSession, data_dir: str, store_path: str | None = None, old: int | None = None, new: int | None = None
) -> DataFrame:
    """Vertices whose component label changed between two stored versions, by default the last two.

    ``store_path`` is the store of :func:`incremental_components_job`.  Without it, the tables are loaded here in two
    versions: the edges up to the latest day, and those that arrived on it.
    """
    history = LabelHistory(spark, f"{store_path or work_dir(spark, 'component-churn')}/labels")
    if store_path is None:
        edges = read_table(spark, data_dir, "graph_edges")
        day = F.floor(F.unix_seconds("created_at") / 86400)
        latest = edges.agg(F.max(F.struct(day, -F.col("edge_id")))).first()[0]
        start = 0 if latest is None else -latest[1]  # the first row created on the latest day
        history.commit(changed_labels(history.read(), R.vertex_table(spark, data_dir), edges.where(F.col("edge_id") < start)), 0)
        history.commit(changed_labels(history.read(), None, edges.where(F.col("edge_id") >= start)), 1)
    versions = history.versions()
    return label_changes(history.read(versions[-2] if old is None else old), history.read(versions[-1] if new is None else new))


COMPONENT_CHURN_SQL = f"""
WITH RECURSIVE last_day AS (
  SELECT min(edge_id) AS first_edge FROM graph_edges
  WHERE date_trunc('day', created_at) = (SELECT max(date_trunc('day', created_at)) FROM graph_edges)),
before AS (SELECT src, dst FROM graph_edges, last_day WHERE edge_id < first_edge),
verts AS (
  SELECT vid FROM graph_vertices WHERE vid IS NOT NULL
  UNION SELECT src FROM before WHERE src IS NOT NULL UNION SELECT dst FROM before WHERE dst IS NOT NULL),
und AS (SELECT src, dst FROM before WHERE src <> dst UNION SELECT dst, src FROM before WHERE src <> dst),
{COMPONENTS_RECURSIVE},
now AS ({R.EDGE_COMPONENTS_SQL})
SELECT vid, comp.label AS old_label, now.label AS new_label FROM comp JOIN now USING (vid) WHERE comp.label <> now.label
"""

