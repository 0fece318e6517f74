"""Column expressions used by the readers, operators and writers."""

from histograph.functions.parsing import (
    INT64_TEXT,
    adjacency_ids,
    adjacency_line_reason,
    ascii_int64,
    head_tail,
    packed_bin_key,
    pixel_fields,
    pixel_line_reason,
    unpack_channel,
    unpack_intensity,
)

__all__ = [
    "INT64_TEXT",
    "adjacency_ids",
    "adjacency_line_reason",
    "ascii_int64",
    "head_tail",
    "packed_bin_key",
    "pixel_fields",
    "pixel_line_reason",
    "unpack_channel",
    "unpack_intensity",
]
