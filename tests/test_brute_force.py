"""Queries without reference SQL, checked against brute-force Python versions,
stated error bounds, round trips and failure behaviour."""

import math
import os
from collections import Counter, defaultdict, deque

import duckdb
import pytest
from pyspark.sql import functions as F
from histograph.operators.deliveries import HistogramStore
from histograph.plans import component_jobs as J
from histograph.plans import graph_reports as R
from histograph.plans import pixel_reports as PR
from histograph.plans import streaming_reports as SR
from histograph.sources.tables import read_table


def table(data_dir, name, cols="*"):
    return duckdb.sql(f"SELECT {cols} FROM '{os.path.join(data_dir, name + '.parquet')}'").fetchall()


def undirected_adjacency(pairs):
    adj = defaultdict(set)
    for a, b in pairs:
        if a is None or b is None:
            continue
        adj[a].add(b)
        adj[b].add(a)
    return adj


def bfs(adj, start):
    dist = {start: 0}
    queue = deque([start])
    while queue:
        u = queue.popleft()
        for v in adj.get(u, ()):
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    return dist


def union_find_components(vertices, pairs):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in vertices:
        groups[find(v)].append(v)
    return {min(members): members for members in groups.values()}


def test_hop_distance_from_seed(spark, sf_mid):
    pairs = table(sf_mid, "graph_edges", "src, dst")
    want = bfs(undirected_adjacency(pairs), 999999999999999)
    got = {r.vid: r.hops for r in R.hop_distance_from_seed(spark, sf_mid).collect()}
    assert got == want


def test_hop_distance_from_isolated_seed(spark, sf_small):
    got = R.hop_distance_from_seed(spark, sf_small, seed=-42).collect()
    assert [(r.vid, r.hops) for r in got] == [(-42, 0)]


def adjacency_graph(data_dir, spark):
    adj = R.adjacency(spark, data_dir).collect()
    vertices, pairs = set(), []
    for r in adj:
        vertices.add(r.vid)
        for n in r.neighbors:
            vertices.add(n)
            pairs.append((r.vid, n))
    return vertices, pairs


def test_rounds_to_converge(spark, sf_small):
    vertices, pairs = adjacency_graph(sf_small, spark)
    adj = undirected_adjacency(pairs)
    want = {}
    for label, members in union_find_components(vertices, pairs).items():
        want[label] = (len(members), max(bfs(adj, label).values()))
    got = {r.label: (r.size, r.rounds) for r in R.rounds_to_converge(spark, sf_small).collect()}
    assert got == want


def test_lineitem_bipartite_components(spark, sf_small):
    rows = table(sf_small, "lineitem", "l_orderkey, l_partkey")
    vertices = {2 * o for o, _ in rows} | {2 * p + 1 for _, p in rows if p is not None}
    pairs = [(2 * o, 2 * p + 1) for o, p in rows if p is not None]
    want = {label: len(m) for label, m in union_find_components(vertices, pairs).items()}
    got = {r.label: r.size for r in J.lineitem_bipartite_components(spark, sf_small).collect()}
    assert got == want
    assert sum(got.values()) == len(vertices)


def test_approx_distinct_colors_within_bounds(spark, sf_mid):
    exact = {r.image_id: (r.pixels, r.colors) for r in PR.distinct_colors_per_image(spark, sf_mid).collect()}
    approx = {r.image_id: (r.pixels, r.colors_estimate) for r in PR.approx_distinct_colors_per_image(spark, sf_mid).collect()}
    assert exact.keys() == approx.keys()
    within = 0
    for image, (pixels, colors) in exact.items():
        a_pixels, estimate = approx[image]
        assert a_pixels == pixels
        if colors == 0:
            assert estimate == 0
        if colors < 20:
            assert abs(estimate - colors) <= 2
        assert abs(estimate - colors) <= 0.25 * max(colors, 1)
        within += abs(estimate - colors) <= 0.1 * max(colors, 1)
    assert within >= 0.95 * len(exact)


def test_approx_quantiles_within_rank_error(spark, sf_mid):
    values = defaultdict(list)
    for r, g, b in table(sf_mid, "pixel_rows", "red, green, blue"):
        for ch, v in ((1, r), (2, g), (3, b)):
            if v is not None:
                values[ch].append(v)
    got = PR.approx_channel_quantiles(spark, sf_mid).collect()
    assert len(got) == 15
    for row in got:
        vals = sorted(values[row.channel])
        n = len(vals)
        target = math.ceil(row.q * n)
        positions = [i + 1 for i, v in enumerate(vals) if v == row.intensity]
        assert positions, row
        assert min(abs(p - target) for p in positions) <= 0.01 * n + 1


def test_sampled_histogram_is_repeatable_and_unbiased(spark, sf_mid):
    full = {(r.channel, r.intensity): r.cnt for r in PR.rgb_histogram(spark, sf_mid).collect()}
    a = PR.sampled_rgb_histogram(spark, sf_mid, fraction=0.5, seed=3).collect()
    b = PR.sampled_rgb_histogram(spark, sf_mid, fraction=0.5, seed=3).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    for ch in (1, 2, 3):
        total = sum(c for (c_, _), c in full.items() if c_ == ch)
        est = sum(r.est_cnt for r in a if r.channel == ch)
        assert abs(est - total) <= 5 * math.sqrt(total)
    assert all((r.channel, r.intensity) in full for r in a)


def hourly_reference(data_dir):
    return Counter(
        {
            (h, ch, v): n
            for h, ch, v, n in duckdb.sql(
                f"""
                WITH p AS (SELECT epoch_us(captured_at) // 3600000000 AS h, red, green, blue
                           FROM '{os.path.join(data_dir, 'pixel_rows.parquet')}'),
                u AS (SELECT h, 1 AS ch, red AS v FROM p UNION ALL SELECT h, 2, green FROM p
                      UNION ALL SELECT h, 3, blue FROM p)
                SELECT h, ch, v, count(*) FROM u WHERE v IS NOT NULL GROUP BY ALL"""
            ).fetchall()
        }
    )


def hourly_rows(df):
    df = df.select(F.floor(F.unix_micros("hour_start") / 3600000000).cast("bigint").alias("h"), "channel", "intensity", "cnt")
    return Counter({(r.h, r.channel, r.intensity): r.cnt for r in df.collect()})


def test_hourly_histogram(spark, sf_mid):
    assert hourly_rows(PR.hourly_histogram(spark, sf_mid)) == hourly_reference(sf_mid)


def test_streaming_hourly_histogram_matches_batch(spark, sf_small):
    assert hourly_rows(SR.streaming_hourly_histogram(spark, sf_small)) == hourly_reference(sf_small)


def test_color_palette_assigns_nearest_entry(spark, sf_small):
    out = PR.color_palette(spark, sf_small, k=4).collect()
    assert len(out) == len(table(sf_small, "pixel_rows", "red, green, blue"))
    assert all((r.palette_id is None) == (None in (r.red, r.green, r.blue)) for r in out)
    out = [r for r in out if r.palette_id is not None]
    centres = {(r.palette_id, r.palette_red, r.palette_green, r.palette_blue) for r in out}
    assert len({c[0] for c in centres}) <= 4
    for r in out[:200]:
        d = [(r.red - c[1]) ** 2 + (r.green - c[2]) ** 2 + (r.blue - c[3]) ** 2 for c in centres]
        mine = [(r.red - r.palette_red) ** 2 + (r.green - r.palette_green) ** 2 + (r.blue - r.palette_blue) ** 2]
        assert mine[0] <= min(d) + 3 * 255


def test_histogram_upsert_any_order_any_repeat(spark, sf_small, tmp_path):
    partials = read_table(spark, sf_small, "histogram_partials")
    early = partials.where("produced_at < timestamp'2026-03-10'")
    late = partials.where("produced_at >= timestamp'2026-03-10'")
    want = Counter(map(tuple, PR.histogram_upsert(spark, sf_small).collect()))
    for order in ([late, early, late], [early, late, early, partials]):
        store = HistogramStore(spark, str(tmp_path / f"store{len(order)}"))
        for batch in order:
            store.apply(batch)
        assert Counter(map(tuple, store.histogram().collect())) == want


def test_incremental_components_restart(spark, sf_small, tmp_path):
    vertices = R.vertex_table(spark, sf_small)
    edges = read_table(spark, sf_small, "graph_edges").select("edge_id", "src", "dst", "created_at")
    path = str(tmp_path / "inc")
    J.incremental_components_job(spark, vertices, edges, path)
    again = J.incremental_components_job(spark, vertices, edges, path)
    want = R.edge_graph_components(spark, sf_small)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, want.collect()))


def test_histogram_drift_brute_force(spark):
    from histograph.operators.histogram import histogram_drift

    # made-up partials: file b piles up at 0 and 255
    rows = [("a", 1, 10, 5), ("a", 1, 20, 5), ("b", 1, 0, 8), ("b", 1, 255, 8), ("b", 1, 10, 4)]
    partials = spark.createDataFrame(rows, "file_name string, channel int, intensity bigint, cnt bigint")
    got = {r.file_name: (r.pixels, round(r.distance, 9)) for r in histogram_drift(partials).collect()}
    whole = Counter()
    for _, _, v, c in rows:
        whole[v] += c
    total = sum(whole.values())
    for f in ("a", "b"):
        mine = Counter({v: c for ff, _, v, c in rows if ff == f})
        n = sum(mine.values())
        want = 0.5 * sum(abs(mine[v] / n - whole[v] / total) for v in whole)
        assert got[f] == (n, round(want, 9))
