"""Readers for adjacency text: ``vertex,neighbour,neighbour,...`` with 64-bit ids.

A line is valid when it is one or more comma-separated ASCII integers that fit 64
bits, optionally followed by trailing commas.  Anything else (blank lines,
comments, spaces, other separators, words, too-large ids) is skipped by the readers
and listed by :func:`adjacency_quarantine`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histograph.functions.parsing import adjacency_ids, adjacency_line_reason, head_tail


def read_adjacency(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One ``(line_id, vid, neighbors)`` row per valid line, neighbours in listed order.

    Repeated lines and a vertex split over several lines each give their own row;
    repeated neighbours and self-references are kept; a lone id has no neighbours.
    """
    ids = lines.select(*keep, adjacency_ids(F.col(line)).alias("_ids")).where(F.col("_ids").isNotNull())
    vid, rest = head_tail("_ids")
    return ids.select(*keep, vid.alias("vid"), rest.alias("neighbors"))


def adjacency_quarantine(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Every invalid line, unchanged, with a short reason."""
    reason = adjacency_line_reason(F.col(line))
    return lines.select(*keep, line, reason.alias("reason")).where(F.col("reason").isNotNull())


def adjacency_to_edges(adjacency: DataFrame) -> DataFrame:
    """One directed ``(src, dst, attr)`` edge per listed neighbour; ``attr = src``.

    No deduplication and no reversal: repeated lines and entries give repeated rows.
    """
    return adjacency.select(
        F.col("vid").alias("src"), F.explode("neighbors").alias("dst"), F.col("vid").alias("attr")
    )


def declared_vertices(adjacency: DataFrame) -> DataFrame:
    """Distinct ids that have a line of their own."""
    return adjacency.select("vid").distinct()


def adjacency_vertices(adjacency: DataFrame) -> DataFrame:
    """Distinct ids appearing anywhere in a valid line, declared or only as a neighbour."""
    return (
        adjacency.select(F.col("vid"))
        .union(adjacency.select(F.explode("neighbors").alias("vid")))
        .distinct()
    )


def directed_edges(adjacency: DataFrame) -> DataFrame:
    """Distinct directed ``(src, dst)`` pairs; repeated entries carry no extra meaning for labels."""
    return adjacency_to_edges(adjacency).select("src", "dst").distinct()
