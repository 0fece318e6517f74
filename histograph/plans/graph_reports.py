"""Graph queries over the stored adjacency text and edge tables.

``adjacency_lines`` holds raw ``vertex,neighbour,...`` lines; ``graph_edges`` and
``graph_vertices`` hold a second graph as edge rows and a vertex list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histograph.operators import components as CC
from histograph.operators import graph as G
from histograph.operators import rank
from histograph.plans.derived_graphs import order_chain_edges, order_part_edges, order_part_vertices, order_vertices
from histograph.plans.sql_parts import ADJACENCY_CTE, COMPONENTS_RECURSIVE, min_label_rounds_sql
from histograph.session import materialize, work_dir
from histograph.sources import adjacency as A
from histograph.sources.tables import read_table

ROUNDS = 5


def adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.read_adjacency(read_table(spark, data_dir, "adjacency_lines"))


def stored_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed adjacency written once, for queries that read it several times
    (edges, vertex set, per-line joins): the text is parsed only once."""
    return materialize(adjacency(spark, data_dir), "adjacency").df


def edge_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "graph_edges").select("src", "dst")


def vertex_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "graph_vertices").select("vid")


def one_round_edge_labels(edges: DataFrame) -> DataFrame:
    """Labels after one round over directed edges whose endpoints all start with their own id."""
    return G.propagate_once(G.init_labels(CC.edge_vertices(edges)), edges.select("src", "dst"))


# --- parsing and validation -------------------------------------------------------


def read_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjacency(spark, data_dir)


READ_ADJACENCY_SQL = f"WITH {ADJACENCY_CTE} SELECT line_id, vid, neighbors FROM adjacency"


def adjacency_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the lines that are not id lists, with a reason, and return them as stored."""
    path = f"{work_dir(spark, 'adjacency-quarantine')}/quarantine"
    A.adjacency_quarantine(read_table(spark, data_dir, "adjacency_lines")).write.parquet(path)
    return spark.read.parquet(path)


def adjacency_to_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.adjacency_to_edges(adjacency(spark, data_dir))


ADJACENCY_TO_EDGES_SQL = f"WITH {ADJACENCY_CTE} SELECT src, dst, src AS attr FROM adj_edges"


def asymmetric_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.asymmetric_edges(adjacency(spark, data_dir))


ASYMMETRIC_EDGES_SQL = f"""
WITH {ADJACENCY_CTE},
l AS (SELECT DISTINCT src, dst FROM adj_edges WHERE src <> dst)
SELECT src, dst FROM l WHERE NOT EXISTS (SELECT 1 FROM l r WHERE r.src = l.dst AND r.dst = l.src)
"""


def undeclared_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.undeclared_neighbors(adjacency(spark, data_dir))


UNDECLARED_NEIGHBORS_SQL = f"""
WITH {ADJACENCY_CTE}
SELECT dst AS vid, count(*) AS mentions FROM adj_edges
WHERE dst NOT IN (SELECT vid FROM adj_declared) GROUP BY dst
"""


def repeated_vertex_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.repeated_vertex_lines(adjacency(spark, data_dir))


REPEATED_VERTEX_LINES_SQL = f"""
WITH {ADJACENCY_CTE}
SELECT vid, count(*) AS lines, count(DISTINCT neighbors) AS distinct_lists
FROM adjacency GROUP BY vid HAVING count(*) >= 2
"""


# --- edges and vertices -----------------------------------------------------------


def undirected_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.undirected_edges(edge_table(spark, data_dir))


UNDIRECTED_EDGES_SQL = """
WITH p AS (
  SELECT DISTINCT greatest(src, dst) AS hi, least(src, dst) AS lo FROM graph_edges
  WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst)
SELECT hi AS src, lo AS dst FROM p UNION ALL SELECT lo, hi FROM p
"""


def vertices_from_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.vertices_from_edges(edge_table(spark, data_dir))


VERTICES_FROM_EDGES_SQL = """
SELECT src AS vid FROM graph_edges WHERE src IS NOT NULL
UNION SELECT dst FROM graph_edges WHERE dst IS NOT NULL
"""


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.vertex_degrees(edge_table(spark, data_dir), vertex_table(spark, data_dir))


EDGE_GRAPH_CTE = """
verts AS (
  SELECT vid FROM graph_vertices UNION SELECT src FROM graph_edges WHERE src IS NOT NULL
  UNION SELECT dst FROM graph_edges WHERE dst IS NOT NULL),
pairs AS (
  SELECT DISTINCT greatest(src, dst) AS hi, least(src, dst) AS lo FROM graph_edges
  WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst),
und AS (SELECT hi AS src, lo AS dst FROM pairs UNION ALL SELECT lo, hi FROM pairs)"""

VERTEX_DEGREES_SQL = f"""
WITH {EDGE_GRAPH_CTE}
SELECT verts.vid, count(und.dst) AS degree FROM verts LEFT JOIN und ON und.src = verts.vid GROUP BY verts.vid
"""


# --- one label round, piece by piece ----------------------------------------------


def label_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.label_messages(adjacency(spark, data_dir))


LABEL_MESSAGES_SQL = f"""
WITH {ADJACENCY_CTE}
SELECT vid, vid AS label FROM adj_declared UNION ALL SELECT dst, src FROM adj_edges
"""


def min_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.min_label(G.label_messages(adjacency(spark, data_dir)))


MIN_LABEL_SQL = f"""
WITH {ADJACENCY_CTE},
m AS (SELECT vid, vid AS label FROM adj_declared UNION ALL SELECT dst, src FROM adj_edges)
SELECT vid, min(label) AS label FROM m GROUP BY vid
"""


def propagate_once(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = edge_table(spark, data_dir)
    vertices = CC.edge_vertices(edges, vertex_table(spark, data_dir))
    directed = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    return G.propagate_once(G.init_labels(vertices), directed)


PROPAGATE_ONCE_SQL = f"""
WITH {EDGE_GRAPH_CTE}
SELECT verts.vid, least(verts.vid, min(e.src)) AS label
FROM verts LEFT JOIN graph_edges e ON e.dst = verts.vid AND e.src IS NOT NULL GROUP BY verts.vid
"""

ONE_ROUND_CTE = f"""{ADJACENCY_CTE},
ev AS (SELECT src AS vid FROM adj_edges UNION SELECT dst FROM adj_edges),
lab AS (
  SELECT ev.vid, least(ev.vid, min(e.src)) AS label FROM ev LEFT JOIN adj_edges e ON e.dst = ev.vid GROUP BY ev.vid),
trip AS (
  SELECT e.src, e.dst, e.src AS attr, s.label AS src_label, d.label AS dst_label
  FROM adj_edges e JOIN lab s ON s.vid = e.src JOIN lab d ON d.vid = e.dst)"""


def edge_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = A.adjacency_to_edges(adjacency(spark, data_dir))
    return G.edge_triplets(edges, one_round_edge_labels(edges))


EDGE_TRIPLETS_SQL = f"WITH {ONE_ROUND_CTE} SELECT src, dst, attr, src_label, dst_label FROM trip"


def filter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = A.adjacency_to_edges(adjacency(spark, data_dir))
    return G.filter_messages(G.edge_triplets(edges, one_round_edge_labels(edges)))


FILTER_MESSAGES_SQL = f"""
WITH {ONE_ROUND_CTE},
m AS (SELECT dst AS vid, CASE WHEN attr < dst_label THEN attr WHEN src_label < attr THEN src_label END AS label FROM trip)
SELECT vid, label FROM m WHERE label IS NOT NULL
"""


def apply_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = A.adjacency_to_edges(adjacency(spark, data_dir))
    labels = G.init_labels(CC.edge_vertices(edges))
    messages = edges.select(F.col("dst").alias("vid"), F.col("src").alias("label"))
    return G.apply_messages(labels, messages)


APPLY_MESSAGES_SQL = f"WITH {ONE_ROUND_CTE} SELECT vid, label FROM lab"


def attach_labels_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    adj = stored_adjacency(spark, data_dir)
    return G.attach_labels_inner(G.min_label(G.label_messages(adj)), adj)


ATTACH_LABELS_INNER_SQL = f"""
WITH {ADJACENCY_CTE},
m AS (SELECT vid, vid AS label FROM adj_declared UNION ALL SELECT dst, src FROM adj_edges),
lab AS (SELECT vid, min(label) AS label FROM m GROUP BY vid)
SELECT a.line_id, a.vid, a.neighbors, lab.label FROM adjacency a JOIN lab USING (vid)
"""


def attach_labels_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    adj = stored_adjacency(spark, data_dir)
    out = G.attach_labels_outer(G.min_label(G.label_messages(adj)), adj)
    return out.select("vid", "label", F.array_sort("neighbors").alias("neighbors"))


ATTACH_LABELS_OUTER_SQL = f"""
WITH {ADJACENCY_CTE},
m AS (SELECT vid, vid AS label FROM adj_declared UNION ALL SELECT dst, src FROM adj_edges),
lab AS (SELECT vid, min(label) AS label FROM m GROUP BY vid),
nb AS (SELECT vid, list_sort(flatten(list(neighbors))) AS neighbors FROM adjacency GROUP BY vid)
SELECT lab.vid, lab.label, coalesce(nb.neighbors, []) AS neighbors FROM lab LEFT JOIN nb USING (vid)
"""


# --- bounded and converged labels --------------------------------------------------


def bounded_adjacency_labels(adj: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    return CC.bounded_labels(A.declared_vertices(adj), A.adjacency_vertices(adj), A.directed_edges(adj), rounds)


def components_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    return bounded_adjacency_labels(stored_adjacency(spark, data_dir))


BOUNDED_CTE = f"""{ADJACENCY_CTE},
{min_label_rounds_sql("SELECT vid, vid AS label FROM adj_declared", "adj_edges", ROUNDS)}"""

COMPONENTS_BOUNDED_SQL = f"WITH {BOUNDED_CTE} SELECT vid, label FROM l{ROUNDS}"


def components_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    adj = stored_adjacency(spark, data_dir)
    return adj.select("line_id", "vid").join(bounded_adjacency_labels(adj), "vid").select("line_id", "vid", "label")


COMPONENTS_DECLARED_SQL = f"WITH {BOUNDED_CTE} SELECT a.line_id, a.vid, l{ROUNDS}.label FROM adjacency a JOIN l{ROUNDS} USING (vid)"


def edges_min_labels(adj: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    edges = A.directed_edges(adj)
    return CC.directed_min_labels(CC.edge_vertices(edges), edges, rounds)


def components_from_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return edges_min_labels(stored_adjacency(spark, data_dir))


FROM_EDGES_CTE = f"""{ADJACENCY_CTE},
ev AS (SELECT src AS vid FROM adj_edges UNION SELECT dst FROM adj_edges),
{min_label_rounds_sql("SELECT vid, vid AS label FROM ev", "adj_edges", ROUNDS)}"""

COMPONENTS_FROM_EDGES_SQL = f"WITH {FROM_EDGES_CTE} SELECT vid, label FROM l{ROUNDS}"


def adjacency_components(adj: DataFrame) -> DataFrame:
    return CC.connected_components(A.adjacency_to_edges(adj), A.adjacency_vertices(adj))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjacency_components(stored_adjacency(spark, data_dir))


ADJ_CONVERGED_CTE = f"""{ADJACENCY_CTE},
verts AS (SELECT vid FROM adj_vertices),
und AS (SELECT src, dst FROM adj_edges UNION SELECT dst, src FROM adj_edges),
{COMPONENTS_RECURSIVE}"""

CONNECTED_COMPONENTS_SQL = f"WITH RECURSIVE {ADJ_CONVERGED_CTE} SELECT vid, label FROM comp"


def split_components(spark: SparkSession, data_dir: str) -> DataFrame:
    adj = stored_adjacency(spark, data_dir)
    bounded = bounded_adjacency_labels(adj).withColumnRenamed("label", "bounded_label")
    return bounded.join(adjacency_components(adj), "vid").where(F.col("bounded_label") != F.col("label")).select(
        "vid", "bounded_label", "label"
    )


SPLIT_COMPONENTS_SQL = f"""
WITH RECURSIVE {ADJ_CONVERGED_CTE},
{min_label_rounds_sql("SELECT vid, vid AS label FROM adj_declared", "adj_edges", ROUNDS)}
SELECT l{ROUNDS}.vid, l{ROUNDS}.label AS bounded_label, comp.label
FROM l{ROUNDS} JOIN comp USING (vid) WHERE l{ROUNDS}.label <> comp.label
"""


def rounds_to_converge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per component: its smallest id, its size and the eccentricity of that id."""
    adj = stored_adjacency(spark, data_dir)
    edges = A.adjacency_to_edges(adj)
    labels = CC.connected_components(edges, A.adjacency_vertices(adj))
    return CC.component_depths(edges, labels, work_dir(spark, "rounds-to-converge"))


def pregel_min_label(spark: SparkSession, data_dir: str, max_iter: int = 10) -> DataFrame:
    edges = edge_table(spark, data_dir)
    return CC.directed_min_labels(CC.edge_vertices(edges), CC.symmetric_edges(edges), max_iter)


PREGEL_MIN_LABEL_SQL = f"""
WITH {EDGE_GRAPH_CTE},
ev AS (SELECT src AS vid FROM graph_edges WHERE src IS NOT NULL UNION SELECT dst FROM graph_edges WHERE dst IS NOT NULL),
{min_label_rounds_sql("SELECT vid, vid AS label FROM ev", "und", 10)}
SELECT vid, label FROM l10
"""


def hop_distance_from_seed(spark: SparkSession, data_dir: str, seed: int = 999999999999999) -> DataFrame:
    seeds = spark.range(1).select(F.lit(seed).cast("bigint").alias("vid"), F.lit(seed).cast("bigint").alias("root"))
    hops = CC.hop_distances(edge_table(spark, data_dir), seeds, work_dir(spark, "hop-distance"))
    return hops.select("vid", "hops")


# --- components of the edge-table graph --------------------------------------------


def edge_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return CC.connected_components(edge_table(spark, data_dir), vertex_table(spark, data_dir))


EDGE_COMPONENTS_SQL = f"""
WITH RECURSIVE {EDGE_GRAPH_CTE},
{COMPONENTS_RECURSIVE}
SELECT vid, label FROM comp
"""


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every vertex of the edge-table graph."""
    return rank.page_rank(edge_table(spark, data_dir), vertex_table(spark, data_dir))


def component_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    sizes = CC.component_sizes(edge_graph_components(spark, data_dir))
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("components"))


COMPONENT_SIZE_DISTRIBUTION_SQL = f"""
WITH RECURSIVE {EDGE_GRAPH_CTE},
{COMPONENTS_RECURSIVE},
sizes AS (SELECT label, count(*) AS size FROM comp GROUP BY label)
SELECT size, count(*) AS components FROM sizes GROUP BY size
"""


def largest_components(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest components; ``orderBy().limit()`` plans as a per-task top-k."""
    sizes = CC.component_sizes(edge_graph_components(spark, data_dir))
    top = sizes.orderBy(F.col("size").desc(), F.col("label").asc()).limit(k)
    from pyspark.sql import Window

    return top.select(
        F.row_number().over(Window.orderBy(F.col("size").desc(), F.col("label").asc())).cast("int").alias("rank"),
        "label",
        "size",
    )


LARGEST_COMPONENTS_SQL = f"""
WITH RECURSIVE {EDGE_GRAPH_CTE},
{COMPONENTS_RECURSIVE},
sizes AS (SELECT label, count(*) AS size FROM comp GROUP BY label),
r AS (SELECT CAST(row_number() OVER (ORDER BY size DESC, label) AS INT) AS rank, label, size FROM sizes)
SELECT rank, label, size FROM r WHERE rank <= 10
"""


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: vertices, distinct edges, components, largest component, isolated vertices.

    The three inputs (component sizes, distinct pairs, isolated vertices) are tagged
    and stacked, then reduced by one global aggregate.
    """
    edges, vertices = edge_table(spark, data_dir), vertex_table(spark, data_dir)
    labels = CC.connected_components(edges, vertices)
    pairs = CC.clean_undirected_pairs(edges)
    ends = pairs.select(F.col("hi").alias("vid")).union(pairs.select(F.col("lo").alias("vid"))).distinct()
    isolated = labels.join(ends, "vid", "left_anti")
    tagged = (
        CC.component_sizes(labels).select(F.lit("component").alias("kind"), "size")
        .union(pairs.select(F.lit("edge").alias("kind"), F.lit(None).cast("bigint").alias("size")))
        .union(isolated.select(F.lit("isolated").alias("kind"), F.lit(None).cast("bigint").alias("size")))
    )
    is_comp = F.col("kind") == "component"
    return tagged.agg(
        F.coalesce(F.sum(F.when(is_comp, F.col("size"))), F.lit(0)).cast("bigint").alias("vertices"),
        F.count(F.when(F.col("kind") == "edge", 1)).alias("edges"),
        F.count(F.when(is_comp, 1)).alias("components"),
        F.coalesce(F.max(F.when(is_comp, F.col("size"))), F.lit(0)).cast("bigint").alias("largest"),
        F.count(F.when(F.col("kind") == "isolated", 1)).alias("isolated"),
    )


GRAPH_SUMMARY_SQL = f"""
WITH RECURSIVE {EDGE_GRAPH_CTE},
{COMPONENTS_RECURSIVE},
sizes AS (SELECT label, count(*) AS size FROM comp GROUP BY label)
SELECT (SELECT count(*) FROM verts) AS vertices, (SELECT count(*) FROM pairs) AS edges,
       (SELECT count(*) FROM sizes) AS components, (SELECT max(size) FROM sizes) AS largest,
       (SELECT count(*) FROM verts WHERE vid NOT IN (SELECT hi FROM pairs UNION SELECT lo FROM pairs)) AS isolated
"""


# --- derived graphs ------------------------------------------------------------------


def order_chain_components_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = read_table(spark, data_dir, "orders")
    return CC.directed_min_labels(order_vertices(orders), CC.symmetric_edges(order_chain_edges(orders)), ROUNDS)


ORDER_CHAIN_CTE = """
v AS (SELECT DISTINCT o_orderkey AS vid FROM orders),
steps AS (
  SELECT o_orderkey AS a, lag(o_orderkey) OVER w AS b, o_orderdate AS d, lag(o_orderdate) OVER w AS prev_d
  FROM orders WINDOW w AS (PARTITION BY o_custkey ORDER BY o_orderdate, o_orderkey)),
links AS (SELECT a, b FROM steps WHERE d <= prev_d + INTERVAL 365 DAY),
und AS (SELECT a AS src, b AS dst FROM links UNION SELECT b, a FROM links),
verts AS (SELECT vid FROM v)"""

ORDER_CHAIN_COMPONENTS_BOUNDED_SQL = f"""
WITH {ORDER_CHAIN_CTE},
{min_label_rounds_sql("SELECT vid, vid AS label FROM v", "und", ROUNDS)}
SELECT vid, label FROM l{ROUNDS}
"""


def order_chain_components(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = read_table(spark, data_dir, "orders")
    # stored, so that the orders are not put in order once more for the final labels
    links = materialize(order_chain_edges(orders), "order-links").df
    return CC.connected_components(links, order_vertices(orders))


ORDER_CHAIN_COMPONENTS_SQL = f"""
WITH RECURSIVE {ORDER_CHAIN_CTE},
{COMPONENTS_RECURSIVE}
SELECT vid, label FROM comp
"""


def lineitem_bipartite_components(spark: SparkSession, data_dir: str) -> DataFrame:
    lineitem = read_table(spark, data_dir, "lineitem")
    labels = CC.connected_components(order_part_edges(lineitem), order_part_vertices(lineitem))
    return CC.component_sizes(labels)
