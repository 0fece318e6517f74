"""The command-line jobs read text files and write the ordered layouts.
The input lines are made up for the test."""

from histograph.__main__ import main


def read_text(spark, path):
    return [r.value for r in spark.read.text(path).collect()]


def test_components_command(spark, tmp_path):
    graph = tmp_path / "graph.txt"
    graph.write_text("3,2,1\n2,4,3\n1,3,4,6\n5,6\n6,5,7,1\n0,8,9\n4,2,1\n8,0\n9,0\n7,6\n")
    main(["components", str(graph), str(tmp_path / "converged")])
    main(["components", str(graph), str(tmp_path / "declared"), "--variant", "declared"])
    main(["components", str(graph), str(tmp_path / "edges"), "--variant", "edges"])
    assert read_text(spark, str(tmp_path / "converged")) == ["0\t3", "1\t7"]
    assert read_text(spark, str(tmp_path / "declared")) == ["(0,3)", "(1,7)"]
    assert read_text(spark, str(tmp_path / "edges")) == ["0   3", "1   7"]


def test_histogram_text_command(spark, tmp_path):
    pixels = tmp_path / "pixels.txt"
    pixels.write_text("1,2,3\n1,2,3,4\n7,7,7\n")
    main(["histogram-text", str(pixels), str(tmp_path / "hist")])
    assert read_text(spark, str(tmp_path / "hist")) == [
        "1 1 \t2", "1 7 \t1", "2 2 \t2", "2 7 \t1", "3 3 \t2", "3 7 \t1",
    ]
