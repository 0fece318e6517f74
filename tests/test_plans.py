"""Physical plan checks: one scan and one shuffle for the histogram, pruned reads,
no Python UDFs and no cartesian products in the table queries."""

import pytest

from histograph.plans import graph_reports as R
from histograph.plans import pixel_reports as PR


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rgb_histogram_one_scan_one_exchange(spark, sf_small):
    text = plan_text(PR.rgb_histogram(spark, sf_small))
    assert text.count("FileScan parquet") == 1
    assert text.count("Exchange hashpartitioning") == 1
    assert "partial_count" in text


def test_histogram_reads_only_channel_columns(spark, sf_small):
    text = plan_text(PR.rgb_histogram(spark, sf_small))
    assert "ReadSchema: struct<red:bigint,green:bigint,blue:bigint>" in text


def test_pixel_line_parse_reads_two_columns(spark, sf_small):
    text = plan_text(PR.read_pixels_lenient(spark, sf_small))
    assert "ReadSchema: struct<line_id:bigint,line:string>" in text


@pytest.mark.parametrize(
    "query",
    [
        PR.rgb_histogram,
        PR.file_histograms,
        PR.distinct_colors_per_image,
        PR.top_intensities_per_channel,
        R.read_adjacency,
        R.label_messages,
        R.edge_triplets,
        R.asymmetric_edges,
        R.vertex_degrees,
    ],
)
def test_no_python_udf_or_cartesian_product(spark, sf_small, query):
    text = plan_text(query(spark, sf_small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_orders_are_put_in_order_once(spark, tmp_path):
    orders = spark.range(6).selectExpr("id AS o_orderkey", "id % 2 AS o_custkey", "timestamp '1995-01-01' AS o_orderdate")
    orders.write.parquet(str(tmp_path / "orders.parquet"))
    labels = R.order_chain_components(spark, str(tmp_path))
    assert "Window" not in plan_text(labels)
    assert sorted(map(tuple, labels.collect())) == [(i, i % 2) for i in range(6)]
