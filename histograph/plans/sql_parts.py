"""Shared SQL fragments that state query results in plain SQL (DuckDB dialect), for tests."""

#: Lenient pixel parse of ``pixel_lines``: fields 1-3 as BIGINT, else NULL.
LENIENT_PIXELS_CTE = """
pixel_parts AS (
  SELECT *, string_split(line, ',') AS f FROM pixel_lines),
lenient_pixels AS (
  SELECT line_id, file_name, line_no,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS red,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS green,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS blue
  FROM pixel_parts)"""

#: Valid adjacency lines of ``adjacency_lines`` as ``(line_id, vid, neighbors)``.
ADJACENCY_CTE = """
adj_parts AS (
  SELECT line_id, string_split(regexp_replace(line, ',+$', ''), ',') AS parts FROM adjacency_lines),
adj_valid AS (
  SELECT line_id, list_transform(parts, lambda x: TRY_CAST(x AS BIGINT)) AS ids FROM adj_parts
  WHERE list_bool_and(list_transform(parts, lambda x: regexp_full_match(x, '[+-]?[0-9]+')
                                                  AND TRY_CAST(x AS BIGINT) IS NOT NULL))),
adjacency AS (
  SELECT line_id, ids[1] AS vid, ids[2:] AS neighbors FROM adj_valid),
adj_edges AS (
  SELECT vid AS src, unnest(neighbors) AS dst FROM adjacency),
adj_declared AS (
  SELECT DISTINCT vid FROM adjacency),
adj_vertices AS (
  SELECT vid FROM adjacency UNION SELECT dst FROM adj_edges)"""


def unpivot_sql(source: str) -> str:
    """``(channel, intensity)`` rows of a ``red, green, blue`` relation."""
    return (
        f"SELECT 1 AS channel, red AS intensity FROM {source} "
        f"UNION ALL SELECT 2, green FROM {source} "
        f"UNION ALL SELECT 3, blue FROM {source}"
    )


def min_label_rounds_sql(start: str, edges: str, rounds: int, prefix: str = "l") -> str:
    """Chained CTEs ``l0 .. l<rounds>``: each round takes the minimum of a vertex's label
    and the labels sent along ``edges (src, dst)`` by labelled vertices."""
    parts = [f"{prefix}0 AS ({start})"]
    for r in range(1, rounds + 1):
        p = f"{prefix}{r - 1}"
        parts.append(
            f"{prefix}{r} AS (SELECT vid, min(label) AS label FROM ("
            f"SELECT vid, label FROM {p} UNION ALL "
            f"SELECT e.dst AS vid, {p}.label FROM {edges} e JOIN {p} ON e.src = {p}.vid) GROUP BY vid)"
        )
    return ",\n".join(parts)


#: Converged components over an undirected ``und(src, dst)`` relation and a vertex
#: relation ``verts(vid)``; quadratic in component size, so only for small graphs.
COMPONENTS_RECURSIVE = """
reach(vid, label) AS (
  SELECT vid, vid FROM verts
  UNION
  SELECT und.dst, reach.label FROM reach JOIN und ON und.src = reach.vid WHERE reach.label < und.dst),
comp AS (SELECT vid, min(label) AS label FROM reach GROUP BY vid)"""
