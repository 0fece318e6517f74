"""Histogram reports over the stored pixel tables.

``pixel_rows`` holds typed pixels (``pixel_id, image_id, red, green, blue,
captured_at``); ``pixel_lines`` holds raw delivered text lines; ``lineitem`` gives a
deterministic pixel view for the entry query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histograph.operators import histogram as H
from histograph.operators import similar
from histograph.operators.deliveries import HistogramStore
from histograph.plans.sql_parts import LENIENT_PIXELS_CTE, unpivot_sql
from histograph.session import work_dir
from histograph.sources import pixels as P
from histograph.sources.tables import read_table


def lineitem_pixels(lineitem: DataFrame) -> DataFrame:
    """One pixel per lineitem row: order key, price and quantity folded into channels."""
    return lineitem.select(
        (F.col("l_orderkey") % 256).alias("red"),
        (F.floor("l_extendedprice").cast("bigint") % 256).alias("green"),
        (F.floor("l_quantity").cast("bigint") * 5).alias("blue"),
    )


def lineitem_pixel_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of the lineitem pixel view; NULL inputs form a bin counting their rows."""
    return H.rgb_histogram(lineitem_pixels(read_table(spark, data_dir, "lineitem")), keep_null=True)


LINEITEM_PIXEL_HISTOGRAM_SQL = """
WITH pixels AS (
  SELECT l_orderkey % 256 AS red,
         CAST(floor(l_extendedprice) AS BIGINT) % 256 AS green,
         CAST(floor(l_quantity) AS BIGINT) * 5 AS blue
  FROM lineitem)
SELECT 1 AS channel, red AS intensity, count(*) AS cnt FROM pixels GROUP BY red
UNION ALL SELECT 2, green, count(*) FROM pixels GROUP BY green
UNION ALL SELECT 3, blue, count(*) FROM pixels GROUP BY blue
"""


def rgb_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.rgb_histogram(read_table(spark, data_dir, "pixel_rows"))


RGB_HISTOGRAM_SQL = f"""
SELECT channel, intensity, count(*) AS cnt FROM ({unpivot_sql('pixel_rows')})
WHERE intensity IS NOT NULL GROUP BY channel, intensity
"""


def unpivot_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.unpivot_channels(read_table(spark, data_dir, "pixel_rows"), keep=("pixel_id",)).select(
        "pixel_id", F.col("channel").cast("int"), "intensity"
    )


UNPIVOT_CHANNELS_SQL = """
SELECT pixel_id, 1 AS channel, red AS intensity FROM pixel_rows
UNION ALL SELECT pixel_id, 2, green FROM pixel_rows
UNION ALL SELECT pixel_id, 3, blue FROM pixel_rows
"""


def channel_histogram(spark: SparkSession, data_dir: str, column: str = "red") -> DataFrame:
    return H.channel_histogram(read_table(spark, data_dir, "pixel_rows"), column)


CHANNEL_HISTOGRAM_SQL = "SELECT red AS intensity, count(*) AS cnt FROM pixel_rows GROUP BY red"


def channel_histogram_non_null(spark: SparkSession, data_dir: str, column: str = "red") -> DataFrame:
    return H.channel_histogram_non_null(read_table(spark, data_dir, "pixel_rows"), column)


CHANNEL_HISTOGRAM_NON_NULL_SQL = "SELECT red AS intensity, count(red) AS cnt FROM pixel_rows GROUP BY red"


def partial_histograms(spark: SparkSession, data_dir: str, shard: str = "image_id") -> DataFrame:
    return H.partial_histograms(read_table(spark, data_dir, "pixel_rows"), shard)


PARTIAL_HISTOGRAMS_SQL = """
WITH u AS (
  SELECT image_id, 1 AS channel, red AS intensity FROM pixel_rows
  UNION ALL SELECT image_id, 2, green FROM pixel_rows
  UNION ALL SELECT image_id, 3, blue FROM pixel_rows)
SELECT image_id, channel, intensity, count(*) AS cnt FROM u
WHERE intensity IS NOT NULL GROUP BY image_id, channel, intensity
"""


def merge_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.merge_histograms(read_table(spark, data_dir, "histogram_partials"))


MERGE_HISTOGRAMS_SQL = """
SELECT channel, intensity, CAST(sum(cnt) AS BIGINT) AS cnt FROM histogram_partials GROUP BY channel, intensity
"""


def union_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.tagged_channel_histograms(read_table(spark, data_dir, "pixel_rows"), non_null=True)


UNION_HISTOGRAMS_SQL = """
SELECT 1 AS channel, red AS intensity, count(red) AS cnt FROM pixel_rows GROUP BY red
UNION ALL SELECT 2, green, count(green) FROM pixel_rows GROUP BY green
UNION ALL SELECT 3, blue, count(blue) FROM pixel_rows GROUP BY blue
"""


def lenient_pixel_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.read_pixels_lenient(read_table(spark, data_dir, "pixel_lines"), keep=("line_id", "file_name"))


def read_pixels_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.read_pixels_lenient(read_table(spark, data_dir, "pixel_lines"))


READ_PIXELS_LENIENT_SQL = f"WITH {LENIENT_PIXELS_CTE} SELECT line_id, red, green, blue FROM lenient_pixels"


def read_pixels_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fails, as it must, on tables holding any malformed line."""
    return P.read_pixels_strict(read_table(spark, data_dir, "pixel_lines"))


def pixel_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store clean pixels and malformed lines as two tables; returns the stored malformed lines."""
    out = work_dir(spark, "pixel-quarantine")
    P.write_pixel_quarantine(read_table(spark, data_dir, "pixel_lines"), f"{out}/clean", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").select("line_id", "file_name", "line_no", "line", "reason")


def file_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.partial_histograms(lenient_pixel_lines(spark, data_dir), shard="file_name")


FILE_HISTOGRAMS_SQL = f"""
WITH {LENIENT_PIXELS_CTE},
u AS (
  SELECT file_name, 1 AS channel, red AS intensity FROM lenient_pixels
  UNION ALL SELECT file_name, 2, green FROM lenient_pixels
  UNION ALL SELECT file_name, 3, blue FROM lenient_pixels)
SELECT file_name, channel, intensity, count(*) AS cnt FROM u
WHERE intensity IS NOT NULL GROUP BY file_name, channel, intensity
"""


def distinct_line_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered line counted once: copies share a line_id.  Only parsed values are shuffled."""
    pixels = P.read_pixels_lenient(read_table(spark, data_dir, "pixel_lines"))
    return H.rgb_histogram(pixels.groupBy("line_id").agg(*(F.first(c).alias(c) for c in ("red", "green", "blue"))))


DISTINCT_LINE_HISTOGRAM_SQL = f"""
WITH {LENIENT_PIXELS_CTE},
once AS (SELECT DISTINCT line_id, red, green, blue FROM lenient_pixels)
SELECT channel, intensity, count(*) AS cnt FROM ({unpivot_sql('once')})
WHERE intensity IS NOT NULL GROUP BY channel, intensity
"""


def channel_intensity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.channel_intensity_summary(read_table(spark, data_dir, "pixel_rows"))


CHANNEL_INTENSITY_SUMMARY_SQL = """
WITH u AS (
  SELECT 1 AS channel, red AS v FROM pixel_rows
  UNION ALL SELECT 2, green FROM pixel_rows
  UNION ALL SELECT 3, blue FROM pixel_rows)
SELECT channel, count(*) AS pixels, count(*) - count(v) AS nulls,
       count(*) FILTER (WHERE v < 0 OR v > 255) AS out_of_range,
       min(v) AS min_intensity, max(v) AS max_intensity, avg(v) AS mean_intensity
FROM u GROUP BY channel
"""


def top_intensities_per_channel(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return H.top_intensities(read_table(spark, data_dir, "pixel_rows"), k)


TOP_INTENSITIES_PER_CHANNEL_SQL = f"""
WITH h AS (
  SELECT channel, intensity, count(*) AS cnt FROM ({unpivot_sql('pixel_rows')})
  WHERE intensity IS NOT NULL GROUP BY channel, intensity),
r AS (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY cnt DESC, intensity) AS rank FROM h)
SELECT channel, CAST(rank AS INT) AS rank, intensity, cnt FROM r WHERE rank <= 5
"""


def distinct_colors_per_image(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.distinct_colors_per_image(read_table(spark, data_dir, "pixel_rows"))


DISTINCT_COLORS_PER_IMAGE_SQL = """
SELECT image_id, count(*) AS pixels,
       count(DISTINCT CASE WHEN red IS NOT NULL AND green IS NOT NULL AND blue IS NOT NULL
                           THEN struct_pack(r := red, g := green, b := blue) END) AS colors
FROM pixel_rows GROUP BY image_id
"""


def approx_distinct_colors_per_image(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.approx_distinct_colors_per_image(read_table(spark, data_dir, "pixel_rows"))


def approx_channel_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.approx_channel_quantiles(read_table(spark, data_dir, "pixel_rows"))


def sampled_rgb_histogram(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return H.sampled_rgb_histogram(read_table(spark, data_dir, "pixel_rows"), fraction, seed)


def hourly_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.hourly_histogram(read_table(spark, data_dir, "pixel_rows"))


def packed_bin_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fails, as it must, when any value lies outside 0-999."""
    return H.packed_bin_histogram(read_table(spark, data_dir, "pixel_rows"))


def write_histogram_text(spark: SparkSession, data_dir: str, style: str = "spaced") -> DataFrame:
    """Render the typed-pixel histogram and write it as a text folder in ``style``."""
    from histograph.sources.sinks import write_histogram_text as write

    hist = H.rgb_histogram(read_table(spark, data_dir, "pixel_rows"))
    return write(hist, work_dir(spark, "histogram-text"), style)


WRITE_HISTOGRAM_TEXT_SQL = f"""
WITH h AS (
  SELECT channel, intensity, count(*) AS cnt FROM ({unpivot_sql('pixel_rows')})
  WHERE intensity IS NOT NULL GROUP BY channel, intensity)
SELECT channel, intensity, cnt, printf('%d %d \t%d', channel, intensity, cnt) AS line FROM h
"""


def histogram_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stored delivery to a fresh histogram store and read its histogram."""
    store = HistogramStore(spark, work_dir(spark, "histogram-store"))
    store.apply(read_table(spark, data_dir, "histogram_partials"))
    return store.histogram()


HISTOGRAM_UPSERT_SQL = """
WITH d AS (SELECT DISTINCT shard, produced_at, channel, intensity, cnt FROM histogram_partials),
latest AS (SELECT shard, max(produced_at) AS produced_at FROM d GROUP BY shard)
SELECT channel, intensity, CAST(sum(cnt) AS BIGINT) AS cnt
FROM d JOIN latest USING (shard, produced_at) GROUP BY channel, intensity
"""


def color_palette(spark: SparkSession, data_dir: str, k: int = 8, seed: int = 7) -> DataFrame:
    """Cluster complete pixels into ``k`` palette colours and label each pixel."""
    from histograph.operators.palette import color_palette as palette

    return palette(read_table(spark, data_dir, "pixel_rows"), k=k, seed=seed)


def file_histogram_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each file's channel histogram lies from the whole table's (0 = same shape, 1 = disjoint)."""
    return H.histogram_drift(H.partial_histograms(lenient_pixel_lines(spark, data_dir), shard="file_name"))


FILE_HISTOGRAM_DRIFT_SQL = f"""
WITH {LENIENT_PIXELS_CTE},
u AS (
  SELECT file_name, 1 AS channel, red AS v FROM lenient_pixels
  UNION ALL SELECT file_name, 2, green FROM lenient_pixels
  UNION ALL SELECT file_name, 3, blue FROM lenient_pixels),
fh AS (SELECT file_name, channel, v, count(*) AS c FROM u WHERE v IS NOT NULL GROUP BY file_name, channel, v),
ah AS (SELECT channel, v, sum(c) AS a FROM fh GROUP BY channel, v),
tot AS (SELECT channel, sum(a) AS t FROM ah GROUP BY channel),
ft AS (SELECT file_name, channel, sum(c) AS n FROM fh GROUP BY file_name, channel)
SELECT fh.file_name, fh.channel, CAST(ft.n AS BIGINT) AS pixels,
       0.5 * (1 + sum(abs(fh.c / ft.n - ah.a / tot.t) - ah.a / tot.t)) AS distance
FROM fh JOIN ah USING (channel, v) JOIN tot USING (channel) JOIN ft USING (file_name, channel)
GROUP BY fh.file_name, fh.channel, ft.n
"""


def similar_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every image, the five others whose colour histograms are most like its own."""
    found = similar.similar_images(read_table(spark, data_dir, "pixel_rows"))
    return found.select(F.col("id").alias("image_id"), F.col("other").alias("similar_id"), "distance")


SIMILAR_IMAGES_SQL = """
WITH v AS (
  SELECT image_id, unnest([{'c': 1, 'i': red}, {'c': 2, 'i': green}, {'c': 3, 'i': blue}], recursive := true) FROM pixel_rows
), b AS (SELECT image_id, c, i, count(*) AS n FROM v WHERE i IS NOT NULL GROUP BY ALL),
s AS (SELECT image_id, c, i, n / sum(n) OVER (PARTITION BY image_id, c) AS share FROM b),
whole AS (SELECT image_id FROM s GROUP BY image_id HAVING count(DISTINCT c) = 3),
d AS (
  SELECT x.image_id, y.image_id AS similar_id,
         1 - (SELECT coalesce(sum(least(p.share, q.share)), 0) / 3 FROM s p JOIN s q USING (c, i)
              WHERE p.image_id = x.image_id AND q.image_id = y.image_id) AS distance
  FROM whole x JOIN whole y ON x.image_id <> y.image_id
)
SELECT image_id, similar_id, distance FROM d
QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY distance, similar_id) <= 5
"""
