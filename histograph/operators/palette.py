"""Colour palettes: k-means over (red, green, blue) and nearest-entry assignment.

Spark ML's k-means runs its assignment and centroid updates as distributed
aggregations; only the ``k`` centres travel to the driver.  Pixels with a NULL
channel stay, with a NULL palette entry.
"""

from __future__ import annotations

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def color_palette(pixels: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 100) -> DataFrame:
    """``(pixel_id, image_id, red, green, blue, palette_id, palette_red, palette_green, palette_blue)``.

    One row per pixel.  Warns when the clustering still moved after ``max_iter`` rounds.
    """
    complete = pixels.where(F.col("red").isNotNull() & F.col("green").isNotNull() & F.col("blue").isNotNull())
    features = VectorAssembler(inputCols=["red", "green", "blue"], outputCol="features").transform(complete)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="palette_id").fit(features)
    if model.summary.numIter >= max_iter:
        warnings.warn(f"the palette did not settle within {max_iter} rounds", stacklevel=2)
    centres = [(i, *(int(round(v)) for v in c)) for i, c in enumerate(model.clusterCenters())]
    palette = pixels.sparkSession.createDataFrame(
        centres, "palette_id int, palette_red bigint, palette_green bigint, palette_blue bigint"
    )
    assigned = model.transform(features).select("pixel_id", "image_id", "red", "green", "blue", "palette_id")
    # the palette has exactly k rows, so broadcasting it is safe at any input size
    coloured = assigned.join(F.broadcast(palette), "palette_id").select(
        "pixel_id", "image_id", "red", "green", "blue", "palette_id", "palette_red", "palette_green", "palette_blue"
    )
    unread = pixels.where("red IS NULL OR green IS NULL OR blue IS NULL")
    return coloured.unionByName(unread.select("pixel_id", "image_id", "red", "green", "blue"), allowMissingColumns=True)
