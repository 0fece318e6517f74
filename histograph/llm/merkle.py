"""Merkle-tree fingerprints of texts, as column expressions.

A text is a tree: sections between blank lines, paragraphs between line breaks, and pieces of a paragraph.
Each node's hash is made from those of its children.  So equal roots mean equal texts,
and where roots differ, the branches that differ show which paragraphs were edited.

The words themselves tell where a piece ends, so an edit changes the pieces around it and no others.  A fingerprint has the root
and the smallest hashes of pieces, from which two fingerprints tell how alike their texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SECTION_END, _PARAGRAPH_END = "\n\n", "\n"
#: A piece ends at a space after one of these signs, if it has at least 16 characters, and at 96 at the latest.
_PIECE = "(?s).{16,95}?(?<=[dnrst.,!?]) |.{1,96}"
#: Hashes of pieces in a fingerprint, and hexadecimal digits of each.
SKETCH, DIGITS = 64, 8


def tree(text: Column) -> Column:
    """The hash of each piece, nested by section and paragraph; null counts as empty."""

    def pieces(paragraph: Column) -> Column:
        return F.transform(F.regexp_extract_all(paragraph, F.lit(_PIECE), F.lit(0)), lambda x: F.xxhash64(x))

    def paragraphs(section: Column) -> Column:
        return F.transform(F.split(section, _PARAGRAPH_END), pieces)

    return F.transform(F.split(F.coalesce(text, F.lit("")), _SECTION_END), paragraphs)


def paragraph_hashes(nodes: Column) -> Column:
    """One hash per paragraph of a :func:`tree`, nested by section."""
    return F.transform(nodes, lambda section: F.transform(section, lambda paragraph: F.xxhash64(paragraph)))


def root(nodes: Column) -> Column:
    """64 hexadecimal digits over the hashes of all sections."""
    sections = F.transform(paragraph_hashes(nodes), lambda section: F.hex(F.xxhash64(F.size(section), section)))
    return F.sha2(F.array_join(sections, " "), 256)


def fingerprint(nodes: Column) -> Column:
    """The :func:`root` of a tree, a point, and the smallest hashes of its pieces."""
    hashes = F.transform(F.flatten(F.flatten(nodes)), lambda x: F.right(F.lpad(F.hex(x), 16, "0"), F.lit(DIGITS)))
    return F.concat(root(nodes), F.lit("."), F.array_join(F.slice(F.array_sort(F.array_distinct(hashes)), 1, SKETCH), ""))


def likeness(a: Column, b: Column) -> Column:
    """How alike the texts of two fingerprints are, from 0 to 1: the share of their different pieces that both have.

    It is exact for texts of up to :data:`SKETCH` different pieces and an estimate from as many for longer ones.
    """
    x, y = (F.regexp_extract_all(F.substring_index(c, ".", -1), F.lit(f".{{{DIGITS}}}"), F.lit(0)) for c in (a, b))
    every = F.slice(F.array_sort(F.array_union(x, y)), 1, SKETCH)
    share = F.size(F.array_intersect(every, F.array_intersect(x, y))) / F.size(every)
    return F.when(a == b, 1.0).when(F.size(every) == 0, 0.0).otherwise(2 * share / (1 + share))


def edited_paragraphs(a: Column, b: Column) -> Column:
    """Numbers, from 0, of the paragraphs of tree ``a`` that tree ``b`` lacks."""
    x, y = (F.flatten(paragraph_hashes(nodes)) for nodes in (a, b))
    missing = F.transform(x, lambda paragraph, i: F.when(~F.array_contains(y, paragraph), i))
    return F.filter(missing, lambda i: i.isNotNull())


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``tree`` of every row; equal texts have equal fingerprints.

    Null and empty texts share a fingerprint.  Other columns are ignored.
    """
    trees = docs.select(F.col(id_col).alias("doc_id"), tree(F.col(text_col)).alias("tree"))
    return trees.select("doc_id", fingerprint(F.col("tree")).alias("fingerprint"), "tree")
