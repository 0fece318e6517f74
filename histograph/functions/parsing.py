"""Parsing of comma-separated integer text, kept entirely in JVM-side expressions.

A field is an *ASCII integer* when it is an optional ``+`` or ``-`` followed by ASCII
digits only, and its value fits a signed 64-bit integer.  Spark's own cast is more
forgiving (it trims spaces), so every cast here is guarded by a regular expression.
The expressions end in ``\\z``, not ``$``: Java's ``$`` also matches before a final
``\\r`` or ``\\n``, which would let ``"3\\r"`` pass as clean.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Java regular expression for one ASCII integer field.
INT64_TEXT = r"^[+-]?[0-9]+\z"
#: A clean pixel value: unsigned digits with an optional ``+``.
UNSIGNED_TEXT = r"^\+?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_int64(field: Column | str) -> Column:
    """The field's BIGINT value if it is an ASCII integer that fits 64 bits, else NULL."""
    field = _col(field)
    return F.when(field.rlike(INT64_TEXT), field.try_cast("bigint"))


def pixel_fields(line: Column | str) -> Column:
    """Split a pixel line into at most four parts: fields 1-3 and the unsplit rest.

    Splitting with a limit keeps very long lines cheap: only the first three fields
    are ever separated, whatever follows them.
    """
    return F.split(_col(line), ",", 4)


def pixel_line_reason(line: Column | str) -> Column:
    """NULL for a clean pixel line, else a short reason.

    Clean means exactly three comma-separated fields, each unsigned ASCII digits with
    an optional leading ``+``, each value within 0-255.
    """
    line = _col(line)
    parts = pixel_fields(line)
    fields = [F.get(parts, i) for i in range(3)]
    not_digits = [~f.rlike(UNSIGNED_TEXT) for f in fields]
    values = [f.try_cast("bigint") for f in fields]
    out_of_range = [v.isNull() | (v > 255) for v in values]
    reason = F.when(line == "", F.lit("blank line"))
    reason = reason.when(F.size(parts) < 3, F.lit("fewer than three fields"))
    reason = reason.when(F.size(parts) > 3, F.lit("more than three fields"))
    for i, bad in enumerate(not_digits):
        reason = reason.when(bad, F.lit(f"field {i + 1} is not an unsigned integer"))
    for i, bad in enumerate(out_of_range):
        reason = reason.when(bad, F.lit(f"field {i + 1} is outside 0-255"))
    return reason


def adjacency_ids(line: Column | str) -> Column:
    """All ids of a valid adjacency line as ``ARRAY<BIGINT>``, or NULL for an invalid line.

    Valid: one or more comma-separated ASCII integers fitting 64 bits, optionally
    followed by trailing commas (dropped).  Each element is checked on its own, which
    keeps the check linear for hub lines tens of kilobytes long.
    """
    stripped = F.regexp_replace(_col(line), r",+\z", "")
    parts = F.split(stripped, ",", -1)
    ids = F.transform(parts, lambda p: F.when(p.rlike(INT64_TEXT), p.try_cast("bigint")))
    return F.when(F.forall(ids, lambda x: x.isNotNull()), ids)


def adjacency_line_reason(line: Column | str) -> Column:
    """NULL for a valid adjacency line, else a short reason."""
    line = _col(line)
    stripped = F.regexp_replace(line, r",+\z", "")
    parts = F.split(stripped, ",", -1)
    return (
        F.when(stripped == "", F.lit("blank line"))
        .when(line.startswith("#"), F.lit("comment line"))
        .when(F.exists(parts, lambda p: ~p.rlike(INT64_TEXT)), F.lit("not a comma-separated integer list"))
        .when(F.exists(parts, lambda p: p.try_cast("bigint").isNull()), F.lit("id does not fit 64 bits"))
    )


def head_tail(ids: Column | str) -> tuple[Column, Column]:
    """First element and the rest (possibly empty) of an array."""
    ids = _col(ids)
    return F.get(ids, 0), F.slice(ids, 2, F.greatest(F.size(ids) - 1, F.lit(0)))


def packed_bin_key(channel: Column | str, intensity: Column | str) -> Column:
    """One BIGINT bin key, ``10000 * channel + intensity``.

    The packing is exact only for intensities 0-999, so any other value raises an
    error instead of landing in a wrong bin.
    """
    channel, intensity = _col(channel), _col(intensity)
    return F.when(
        intensity.between(0, 999), channel.cast("bigint") * 10000 + intensity
    ).otherwise(
        F.raise_error(F.concat(F.lit("intensity outside 0-999 cannot be packed: "), intensity.cast("string")))
    )


def unpack_channel(bin_key: Column | str) -> Column:
    return (_col(bin_key) / 10000).cast("bigint").cast("int")


def unpack_intensity(bin_key: Column | str) -> Column:
    return _col(bin_key) % 10000
