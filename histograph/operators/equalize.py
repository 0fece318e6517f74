"""Histogram equalisation: spread each image's channel values evenly over 0-255."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from histograph.operators.histogram import CHANNELS, partial_histograms
from histograph.session import materialize


def equalized_values(pixels: DataFrame) -> DataFrame:
    """``(image_id, channel, intensity, level)``: the new level of each value of each image and channel.

    With ``c(v)`` of ``n`` values at most ``v``, and ``c0`` of them equal to the smallest, the level is
    ``255 * (c(v) - c0) / (n - c0)``, rounded half up in whole numbers.  The only value of a
    channel keeps its level.  The window runs over bins, not pixels.
    """
    bins = partial_histograms(pixels, "image_id")
    channel = Window.partitionBy("image_id", "channel")
    upto = F.sum("cnt").over(channel.orderBy("intensity").rowsBetween(Window.unboundedPreceding, 0))
    counted = bins.withColumn("c", upto).withColumn("n", F.sum("cnt").over(channel)).withColumn("c0", F.min("c").over(channel))
    level = F.expr("CASE WHEN n = c0 THEN intensity ELSE (510 * (c - c0) + n - c0) DIV (2 * (n - c0)) END")
    return counted.select("image_id", "channel", "intensity", level.alias("level"))


def equalize(pixels: DataFrame) -> DataFrame:
    """Every pixel with its equalised ``red``, ``green`` and ``blue``; NULL stays NULL.

    The levels are stored before they are joined: small ones are then broadcast by their real
    size, and otherwise the partitions of a very large image can be split.
    """
    levels = materialize(equalized_values(pixels), "equalized-values").df
    out = pixels.select("pixel_id", "image_id", *CHANNELS)
    for name, number in CHANNELS.items():
        found = levels.where(F.col("channel") == number).select(
            F.col("image_id").alias("_image"), F.col("intensity").alias("_value"), F.col("level").alias("_level")
        )
        same = out.image_id.eqNullSafe(found["_image"]) & (out[name] == found["_value"])
        out = out.join(found, same, "left").withColumn(name, F.col("_level").cast("bigint")).drop("_image", "_value", "_level")
    return out
