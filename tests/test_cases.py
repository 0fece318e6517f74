"""Hand-made inputs with known answers: dirty pixel lines, adjacency corner cases,
and the small sample graph.  Every line here is made up for the test."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from histograph.functions.parsing import packed_bin_key
from histograph.operators import components as CC
from histograph.operators import histogram as H
from histograph.plans import component_jobs as J
from histograph.plans import graph_reports as R
from histograph.sources import adjacency as A


def lines_df(spark, lines):
    return spark.createDataFrame(
        [(i + 1, "f.csv", i + 1, s) for i, s in enumerate(lines)],
        "line_id bigint, file_name string, line_no bigint, line string",
    )


def rows(df, *cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


# --- pixels ---------------------------------------------------------------------


def test_packed_bin_key_rejects_values_outside_0_999(spark):
    ok = spark.createDataFrame([(1, 2, 3)], "red bigint, green bigint, blue bigint")
    assert rows(H.packed_bin_histogram(ok), "bin_key", "channel", "intensity", "cnt") == Counter(
        {(10001, 1, 1, 1): 1, (20002, 2, 2, 1): 1, (30003, 3, 3, 1): 1}
    )
    bad = spark.createDataFrame([(-1, 1000, 300)], "red bigint, green bigint, blue bigint")
    with pytest.raises(Exception, match="cannot be packed"):
        H.packed_bin_histogram(bad).collect()
    one = spark.range(1).select(packed_bin_key(F.lit(3), F.lit(999)).alias("k"))
    assert one.first().k == 30999


# --- adjacency parsing ------------------------------------------------------------


def test_adjacency_validity(spark):
    good = ["1,2,,", "-5", "3,3,3,4", "+7,-8"]
    bad = ["1,,2", "1, 2", "# comment", "1;2", "123456789012345678901,1", "", "n/a", ",1", "1,2 "]
    df = lines_df(spark, good + bad)
    parsed = A.read_adjacency(df).orderBy("line_id").collect()
    assert [(r.vid, list(r.neighbors)) for r in parsed] == [(1, [2]), (-5, []), (3, [3, 3, 4]), (7, [-8])]
    quarantined = A.adjacency_quarantine(df).collect()
    assert sorted(r.line for r in quarantined) == sorted(bad)
    assert all(r.reason for r in quarantined)


def test_long_hub_line_parses(spark):
    hub = ",".join(str(i) for i in range(-1, 20000))
    parsed = A.read_adjacency(lines_df(spark, [hub])).first()
    assert parsed.vid == -1 and len(parsed.neighbors) == 20000


# --- component variants -------------------------------------------------------------

GRAPH_CASES = {
    # name: (lines, bounded, declared, from_edges, converged)
    "isolated": (["1,2", "2,1", "9"], {(1, 2), (9, 1)}, {(1, 2), (9, 1)}, {(1, 2)}, {(1, 2), (9, 1)}),
    "undeclared": (["5,1"], {(5, 2)}, {(5, 1)}, {(1, 1), (5, 1)}, {(1, 2)}),
    "one_way": (["1", "2,1"], {(1, 1), (2, 1)}, {(1, 1), (2, 1)}, {(1, 1), (2, 1)}, {(1, 2)}),
    "repeated": (["1,2", "1,2", "2,1"], {(1, 2)}, {(1, 3)}, {(1, 2)}, {(1, 2)}),
    "self_loop": (["4,4"], {(4, 1)}, {(4, 1)}, {(4, 1)}, {(4, 1)}),
    "trailing_comma": (["1,2,", "2,1"], {(1, 2)}, {(1, 2)}, {(1, 2)}, {(1, 2)}),
    "wide_ids": (["-3,5000000000", "5000000000,-3"], {(-3, 2)}, {(-3, 2)}, {(-3, 2)}, {(-3, 2)}),
    "path_of_eight": (
        ["0,1", "1,0,2", "2,1,3", "3,2,4", "4,3,5", "5,4,6", "6,5,7", "7,6"],
        {(0, 6), (1, 1), (2, 1)},
        {(0, 6), (1, 1), (2, 1)},
        {(0, 6), (1, 1), (2, 1)},
        {(0, 8)},
    ),
    "sample": (
        ["3,2,1", "2,4,3", "1,3,4,6", "5,6", "6,5,7,1", "0,8,9", "4,2,1", "8,0", "9,0", "7,6"],
        {(0, 3), (1, 7)},
        {(0, 3), (1, 7)},
        {(0, 3), (1, 7)},
        {(0, 3), (1, 7)},
    ),
}


def sizes(df):
    return {tuple(r) for r in CC.component_sizes(df).select("label", "size").collect()}


@pytest.mark.parametrize("case", sorted(GRAPH_CASES))
def test_component_variants(spark, case):
    lines, bounded, declared, from_edges, converged = GRAPH_CASES[case]
    adj = A.read_adjacency(lines_df(spark, lines))
    labels = R.bounded_adjacency_labels(adj)
    assert sizes(labels) == bounded
    assert sizes(adj.select("vid").join(labels, "vid")) == declared
    assert sizes(R.edges_min_labels(adj)) == from_edges
    assert sizes(R.adjacency_components(adj)) == converged


def test_sample_graph_rounds(spark, tmp_path):
    lines = GRAPH_CASES["sample"][0]
    adj = A.read_adjacency(lines_df(spark, lines))
    snaps = J.RoundSnapshots(spark, str(tmp_path / "state"))
    J.bounded_rounds(adj, snaps, 5)
    expected = {
        1: [0, 1, 2, 1, 1, 5, 1, 6, 0, 0],
        2: [0, 1, 1, 1, 1, 1, 1, 1, 0, 0],
        5: [0, 1, 1, 1, 1, 1, 1, 1, 0, 0],
    }
    for r, labels in expected.items():
        got = {row.vid: row.label for row in snaps.read(r).collect()}
        assert [got[v] for v in range(10)] == labels
    messages = R.G.label_messages(adj)
    assert messages.count() == 28


def test_bounded_job_resumes_from_last_round(spark, tmp_path):
    lines = lines_df(spark, GRAPH_CASES["path_of_eight"][0])
    adj = A.read_adjacency(lines)
    snaps = J.RoundSnapshots(spark, str(tmp_path / "state"))
    J.bounded_rounds(adj, snaps, 2)
    assert snaps.last_complete() == 2
    resumed = J.bounded_rounds(adj, snaps, 5)
    fresh = J.bounded_rounds(adj, J.RoundSnapshots(spark, str(tmp_path / "fresh")), 5)
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, fresh.collect()))


def test_converged_components_raise_on_cap(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(64)], "src bigint, dst bigint")
    with pytest.raises(CC.NotConvergedError):
        CC.connected_components(edges, max_iter=1)
    labels = CC.connected_components(edges, max_iter=50)
    assert {r.label for r in labels.collect()} == {0}


def test_star_and_long_path(spark):
    star = [(0, i) for i in range(1, 300)] + [(1000 + i, 1001 + i) for i in range(500)]
    edges = spark.createDataFrame(star, "src bigint, dst bigint")
    got = sizes(CC.connected_components(edges))
    assert got == {(0, 300), (1000, 501)}


def test_order_chain_of_a_large_customer_and_of_orders_without_one(spark):
    import datetime
    import random

    from histograph.plans.derived_graphs import order_chain_edges

    rng, start = random.Random(5), datetime.date(2020, 1, 1)
    rows = [(k, rng.choice([1, 1, 1, 2, None]), rng.choice([None, start + datetime.timedelta(days=rng.choice([0, 1, 400, 800, 801]))])) for k in range(200)]
    expected = set()
    for customer in (1, 2, None):
        chain = sorted((d, k) for k, c, d in rows if c == customer and d)
        expected |= {(b, a) for (d, a), (e, b) in zip(chain, chain[1:]) if (e - d).days <= 365}
    orders = spark.createDataFrame(rows, "o_orderkey long, o_custkey long, o_orderdate date")
    found = [tuple(r) for r in order_chain_edges(orders).collect()]
    assert set(found) == expected and len(found) == len(expected)


def test_vertices_of_edges_that_link_nothing_stay(spark, tmp_path):
    from histograph.plans.component_jobs import incremental_components_job

    edges = spark.createDataFrame([(1, 2), (7, None), (9, 9), (None, None)], "src long, dst long")
    vertices = spark.createDataFrame([(5,)], "vid long")
    expected = {1: 1, 2: 1, 5: 5, 7: 7, 9: 9}
    assert {r.vid: r.label for r in CC.connected_components(edges, vertices).collect()} == expected
    dated = edges.selectExpr("monotonically_increasing_id() AS edge_id", "src", "dst", "timestamp'2026-03-01' AS created_at")
    dated = spark.createDataFrame(dated.orderBy("edge_id").collect(), dated.schema)
    labels = incremental_components_job(spark, vertices, dated, str(tmp_path / "store"))
    assert {r.vid: r.label for r in labels.collect()} == expected
    highest = max(r.edge_id for r in dated.collect())
    later = spark.createDataFrame([(highest + 1, 2, 7), (highest + 2, 9, 11)], "edge_id long, src long, dst long")
    later = dated.union(later.selectExpr("*", "timestamp'2026-03-02' AS created_at"))
    more = spark.createDataFrame([(5,), (6,)], "vid long")
    labels = incremental_components_job(spark, more, later, str(tmp_path / "store"))
    assert {r.vid: r.label for r in labels.collect()} == {1: 1, 2: 1, 7: 1, 5: 5, 6: 6, 9: 9, 11: 9}


def test_pregel_updates_recipients_only_and_lets_them_send_again(spark):
    from histograph.operators.pregel import pregel

    vertices = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "vid long, attr long")
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 2)], "src long, dst long")

    def run(**options):
        return {r.vid: r.attr for r in pregel(vertices, edges, **options).collect()}

    count = run(max_iter=1, send=lambda s, d, e: s, merge=F.count, update=lambda a, m: m)
    assert count == {1: 1, 2: 2, 3: 1}
    summed = run(max_iter=3, send=lambda s, d, e: F.lit(1), merge=F.sum, update=lambda a, m: a + m, recipients_send=True)
    assert summed == {1: 1, 2: 4, 3: 3}


def test_sample_does_not_depend_on_how_rows_are_split(spark):
    from histograph.operators.histogram import sampled_rgb_histogram

    pixels = spark.range(5000).selectExpr("id AS pixel_id", "id % 7 AS red", "id % 5 AS green", "id % 3 AS blue")
    a, b = (sampled_rgb_histogram(pixels.repartition(n), 0.2, 1).collect() for n in (2, 9))
    assert sorted(a) == sorted(b) and abs(sum(r.est_cnt for r in a) - 15000) < 1500


def test_bounded_job_runs_again_in_its_folder(spark, tmp_path):
    from histograph.plans.component_jobs import bounded_components_job

    lines = spark.createDataFrame([(0, "1,2"), (1, "2,3"), (2, "3,4"), (3, "4")], "line_id long, line string")
    first, again, fewer = (
        {tuple(r) for r in bounded_components_job(spark, lines, str(tmp_path), rounds).collect()} for rounds in (3, 3, 1)
    )
    assert first == again == {(1, 4)} and fewer == {(1, 2), (2, 1), (3, 1)}
