"""The stored history of a histogram, against a replay of its deliveries in order."""

from collections import Counter, defaultdict
from datetime import datetime, timezone

import duckdb
import pytest

from histograph.operators.history import histogram_as_of, histogram_history

SCHEMA = "shard string, channel int, intensity long, cnt long, produced_at timestamp"


def replay(rows):
    """Rows as (shard, channel, intensity, cnt, time); gives the states of each bin and the histogram after each moment."""
    deliveries = defaultdict(lambda: defaultdict(Counter))
    for shard, channel, intensity, n, at in set(rows):
        deliveries[at][shard][channel, intensity] += n
    held, total, states, moments = defaultdict(Counter), Counter(), defaultdict(list), {}
    for at in sorted(deliveries):
        before = Counter(total)
        for shard, counts in deliveries[at].items():
            total.subtract(held[shard])
            total.update(counts)
            held[shard] = counts
        for key in set(total) | set(before):
            if total[key] != before[key]:
                states[key].append((at, total[key]))
        moments[at] = {key: n for key, n in total.items() if n}
    ends = {key: [at for at, _ in found[1:]] + [None] for key, found in states.items()}
    return {(*key, at, end, n) for key, found in states.items() for (at, n), end in zip(found, ends[key])}, moments


def found(history):
    rows = [tuple(r) for r in history.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_corrections_ties_and_empty_bins(spark):
    one, two, three = (datetime(2026, 3, d, h) for d, h in ((1, 5), (1, 9), (4, 0)))
    rows = [
        ("a", 1, 7, 5, one), ("a", 1, 7, 5, one), ("a", 1, 7, 2, one), ("b", 1, 7, 3, two), ("a", 1, None, 4, two),
        ("b", 1, None, 1, three), (None, 2, 0, 0, three), (None, 2, 9, 6, one),
    ]
    history = histogram_history(spark.createDataFrame(rows, SCHEMA))
    states, moments = replay(rows)
    assert found(history) == states
    for at, expected in moments.items():
        current = histogram_as_of(history, at.replace(tzinfo=timezone.utc)).collect()
        assert {(r.channel, r.intensity): r.cnt for r in current} == expected
    assert found(histogram_history(spark.createDataFrame([], SCHEMA))) == set()
