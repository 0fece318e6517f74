"""Per-channel intensity histograms.

A histogram is ``(channel INT, intensity BIGINT, cnt BIGINT)``: channel 1 is red,
2 green, 3 blue.  It is sparse: values that never occur have no row.

The central plan is :func:`rgb_histogram`: each pixel is unpivoted into three
``(channel, intensity)`` rows inside the scan stage and counted with a hash
aggregate, so the input is read once and the partial counts (at most one row per
bin per task) are all that is shuffled.  A union of three per-column group-bys
would read the input three times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANNELS = {"red": 1, "green": 2, "blue": 3}
HISTOGRAM_COLUMNS = ("channel", "intensity", "cnt")


def unpivot_channels(pixels: DataFrame, keep: tuple[str, ...] = (), red="red", green="green", blue="blue") -> DataFrame:
    """Three ``(channel, intensity)`` rows per pixel; NULLs and out-of-range values kept."""
    stacked = F.expr(f"stack(3, 1, `{red}`, 2, `{green}`, 3, `{blue}`) AS (channel, intensity)")
    return pixels.select(*keep, stacked)


def rgb_histogram(pixels: DataFrame, red="red", green="green", blue="blue", keep_null: bool = False) -> DataFrame:
    """Pixels per (channel, intensity) in one pass.

    NULL values form no bin unless ``keep_null``, in which case each channel's NULL
    values form one bin counting their rows.
    """
    rows = unpivot_channels(pixels, red=red, green=green, blue=blue)
    if not keep_null:
        rows = rows.where(F.col("intensity").isNotNull())
    return rows.groupBy("channel", "intensity").agg(F.count(F.lit(1)).alias("cnt"))


def channel_histogram(pixels: DataFrame, column: str = "red") -> DataFrame:
    """``(intensity, cnt)`` for one column; NULL is one bin that counts its rows."""
    return pixels.groupBy(F.col(column).alias("intensity")).agg(F.count(F.lit(1)).alias("cnt"))


def channel_histogram_non_null(pixels: DataFrame, column: str = "red") -> DataFrame:
    """``(intensity, cnt)`` counting non-NULL values, so the NULL bin shows count 0."""
    return pixels.groupBy(F.col(column).alias("intensity")).agg(F.count(F.col(column)).alias("cnt"))


def tag_channel(histogram: DataFrame, channel: int) -> DataFrame:
    """Prefix a constant channel column to a one-column ``(value, count)`` histogram."""
    value, count = histogram.columns[:2]
    return histogram.select(
        F.lit(channel).cast("int").alias("channel"),
        F.col(value).cast("bigint").alias("intensity"),
        F.col(count).cast("bigint").alias("cnt"),
    )


def union_histograms(*histograms: DataFrame) -> DataFrame:
    """Stack histograms by column position (bag union, every row kept)."""
    if not histograms:
        raise ValueError("union_histograms needs at least one histogram")
    first, *rest = histograms
    out = first
    for h in rest:
        out = out.union(h)
    return out.toDF(*HISTOGRAM_COLUMNS)


def tagged_channel_histograms(pixels: DataFrame, non_null: bool = True) -> DataFrame:
    """The three single-column histograms, tagged with their channel and stacked."""
    build = channel_histogram_non_null if non_null else channel_histogram
    return union_histograms(*(tag_channel(build(pixels, c), ch) for c, ch in CHANNELS.items()))


def partial_histograms(pixels: DataFrame, shard: str = "image_id") -> DataFrame:
    """One storable histogram per shard value: ``(shard, channel, intensity, cnt)``.

    The grouping key includes the bin, so a shard holding a large share of all rows
    still spreads over many reducers, and each task shuffles at most one row per
    (shard, bin) it saw.
    """
    rows = unpivot_channels(pixels, keep=(shard,)).where(F.col("intensity").isNotNull())
    return rows.groupBy(shard, "channel", "intensity").agg(F.count(F.lit(1)).alias("cnt"))


def merge_histograms(partials: DataFrame) -> DataFrame:
    """Sum partial counts per bin (combiner and final reducer in one aggregate).

    NULL intensity is its own bin; bins holding only zero counts keep count 0.
    """
    return partials.groupBy("channel", "intensity").agg(F.sum("cnt").cast("bigint").alias("cnt"))


def sort_histogram(histogram: DataFrame) -> DataFrame:
    """Ascending by channel, then numeric intensity (NULL first)."""
    return histogram.orderBy(F.col("channel").asc(), F.col("intensity").asc_nulls_first())


def packed_bin_histogram(pixels: DataFrame) -> DataFrame:
    """Histogram keyed by ``bin_key = 10000 * channel + intensity``.

    Every non-NULL value is checked while the key is built, before any count can be
    returned; a value outside 0-999 fails the query.
    """
    from histograph.functions.parsing import packed_bin_key, unpack_channel, unpack_intensity

    rows = unpivot_channels(pixels).where(F.col("intensity").isNotNull())
    counts = rows.groupBy(packed_bin_key("channel", "intensity").alias("bin_key")).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return counts.select(
        "bin_key", unpack_channel("bin_key").alias("channel"), unpack_intensity("bin_key").alias("intensity"), "cnt"
    )


def channel_intensity_summary(pixels: DataFrame) -> DataFrame:
    """One profile row per channel: pixels, NULLs, out-of-range values, min, max, mean.

    All eighteen aggregates are computed in one pass over the pixels (no unpivot),
    then the single result row is stacked into three.
    """
    aggs = []
    for name, ch in CHANNELS.items():
        c = F.col(name)
        aggs += [
            F.count(F.when(c.isNull(), 1)).alias(f"nulls_{ch}"),
            F.count(F.when((c < 0) | (c > 255), 1)).alias(f"oor_{ch}"),
            F.min(c).alias(f"min_{ch}"),
            F.max(c).alias(f"max_{ch}"),
            F.avg(c.cast("double")).alias(f"mean_{ch}"),
        ]
    one = pixels.agg(F.count(F.lit(1)).alias("pixels"), *aggs)
    stack_args = ", ".join(
        f"{ch}, pixels, nulls_{ch}, oor_{ch}, min_{ch}, max_{ch}, mean_{ch}" for ch in CHANNELS.values()
    )
    return one.select(
        F.expr(
            f"stack(3, {stack_args}) AS (channel, pixels, nulls, out_of_range, min_intensity, max_intensity, mean_intensity)"
        )
    ).select(
        F.col("channel").cast("int"),
        F.col("pixels").cast("bigint"),
        F.col("nulls").cast("bigint"),
        F.col("out_of_range").cast("bigint"),
        F.col("min_intensity").cast("bigint"),
        F.col("max_intensity").cast("bigint"),
        F.col("mean_intensity").cast("double"),
    )


def top_intensities(pixels: DataFrame, k: int = 5, subsets: int = 64) -> DataFrame:
    """The ``k`` most frequent intensities per channel; ties go to the smaller intensity.

    Exact two-stage top-k over the histogram: bins of a channel are first ranked
    within ``subsets`` hash subsets (so a channel with very many distinct values is
    spread over many tasks), only each subset's top ``k`` survive, and the final
    ranking sees at most ``subsets * k`` rows per channel.  The global top ``k`` is
    always within the union of the subsets' top ``k``.
    """
    from pyspark.sql import Window

    order = (F.col("cnt").desc(), F.col("intensity").asc())
    hist = rgb_histogram(pixels).withColumn("_subset", F.pmod(F.xxhash64("intensity"), F.lit(subsets)))
    local = Window.partitionBy("channel", "_subset").orderBy(*order)
    candidates = hist.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
    final = Window.partitionBy("channel").orderBy(*order)
    return (
        candidates.withColumn("rank", F.row_number().over(final))
        .where(F.col("rank") <= k)
        .select("channel", F.col("rank").cast("int"), "intensity", "cnt")
    )


def _complete_color(pixels: DataFrame):
    return F.col("red").isNotNull() & F.col("green").isNotNull() & F.col("blue").isNotNull()


def distinct_colors_per_image(pixels: DataFrame, image: str = "image_id") -> DataFrame:
    """Exact distinct (red, green, blue) triples per image, with its pixel count.

    Two aggregations: the first groups by (image, colour), so one large image still
    spreads over many reducers; the second counts colours per image from one row
    per (image, colour), partially aggregated before its shuffle.
    """
    per_color = pixels.groupBy(image, "red", "green", "blue").agg(F.count(F.lit(1)).alias("n"))
    return per_color.groupBy(image).agg(
        F.sum("n").cast("bigint").alias("pixels"),
        F.count(F.when(_complete_color(per_color), 1)).alias("colors"),
    )


def approx_distinct_colors_per_image(pixels: DataFrame, image: str = "image_id", rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct colours per image (relative std. error ``rsd``)."""
    color = F.when(_complete_color(pixels), F.struct("red", "green", "blue"))
    return pixels.groupBy(image).agg(
        F.count(F.lit(1)).alias("pixels"),
        F.approx_count_distinct(color, rsd).cast("bigint").alias("colors_estimate"),
    )


QUANTILE_LEVELS = (0.01, 0.25, 0.5, 0.75, 0.99)


def approx_channel_quantiles(pixels: DataFrame, levels=QUANTILE_LEVELS, accuracy: int = 10000) -> DataFrame:
    """Approximate per-channel quantiles (Greenwald-Khanna), rank error about ``1/accuracy``."""
    rows = unpivot_channels(pixels).where(F.col("intensity").isNotNull())
    qs = F.array(*[F.lit(float(q)) for q in levels])
    per_channel = rows.groupBy("channel").agg(F.percentile_approx("intensity", qs, accuracy).alias("values"))
    return per_channel.select(
        "channel", F.posexplode("values").alias("pos", "intensity")
    ).select(
        F.col("channel").cast("int"),
        F.element_at(qs, F.col("pos") + 1).alias("q"),
        F.col("intensity").cast("bigint"),
    )


def sampled_rgb_histogram(pixels: DataFrame, fraction: float = 0.01, seed: int = 42, key: str = "pixel_id") -> DataFrame:
    """Histogram estimated from a random row sample, counts scaled by ``1 / fraction``.

    A hash of the seed and the key decides on each row, so the sample does not depend
    on how the input is split.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    steps = 1 << 30
    hist = rgb_histogram(pixels.where(F.pmod(F.xxhash64(F.lit(seed), key), F.lit(steps)) < int(fraction * steps)))
    return hist.select("channel", "intensity", F.round(F.col("cnt") / F.lit(fraction)).cast("bigint").alias("est_cnt"))


def hourly_histogram(pixels: DataFrame, ts: str = "captured_at") -> DataFrame:
    """Histogram per capture hour (UTC); late rows count in their capture hour."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / 3600) * 3600)
    rows = unpivot_channels(pixels, keep=(hour.alias("hour_start"),))
    return (
        rows.where(F.col("intensity").isNotNull())
        .groupBy("hour_start", "channel", "intensity")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def histogram_drift(partials: DataFrame, shard: str = "file_name") -> DataFrame:
    """Total-variation distance of each shard's channel distribution from the whole's.

    ``partials`` are stored partial histograms ``(shard, channel, intensity, cnt)``.
    For a shard with ``n`` values in a channel whose whole table holds ``t``:
    ``distance = 0.5 * sum_v |c_v / n - a_v / t|`` over every bin ``v``.  Bins the
    shard lacks contribute ``a_v / t``, so the sum is taken over the shard's own
    bins only as ``0.5 * (1 + sum(|c/n - a/t| - a/t))``.  Every table joined here
    has at most one row per bin or per (shard, channel), never one per pixel.
    """
    whole = partials.groupBy("channel", "intensity").agg(F.sum("cnt").alias("a"))
    whole_total = whole.groupBy("channel").agg(F.sum("a").alias("t"))
    shard_total = partials.groupBy(shard, "channel").agg(F.sum("cnt").alias("n"))
    joined = (
        partials.join(whole, ["channel", "intensity"])
        .join(whole_total, "channel")
        .join(shard_total, [shard, "channel"])
    )
    share = F.col("a") / F.col("t")
    term = F.abs(F.col("cnt") / F.col("n") - share) - share
    return joined.groupBy(shard, "channel", "n").agg(F.sum(term).alias("s")).select(
        shard,
        F.col("channel").cast("int"),
        F.col("n").cast("bigint").alias("pixels"),
        (F.lit(0.5) * (F.lit(1.0) + F.col("s"))).alias("distance"),
    )
