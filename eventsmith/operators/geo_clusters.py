"""Service areas: clustering located cells by position.

Cells are placed on the unit sphere (x, y, z from latitude and longitude),
so that distance does not break at the antimeridian or shrink toward the
poles, and clustered with Spark ML's distributed k-means (k-means||
initialisation). Cells with a NaN coordinate, a latitude beyond 90 or a
longitude beyond 180 degrees have no position and are left out. The cell table is a reference table that does not grow with traffic.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AREAS = "cell_id INT, latitude DOUBLE, longitude DOUBLE, area INT, area_latitude DOUBLE, area_longitude DOUBLE"


def _unit_vector(cells: DataFrame) -> DataFrame:
    lat = F.radians(F.col("latitude"))
    lng = F.radians(F.col("longitude"))
    return cells.select(
        "cell_id",
        "latitude",
        "longitude",
        (F.cos(lat) * F.cos(lng)).alias("x"),
        (F.cos(lat) * F.sin(lng)).alias("y"),
        F.sin(lat).alias("z"),
    )


def cluster_cells(cells: DataFrame, k: int = 50, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """``cell_id, latitude, longitude, area`` and the area's centre ``area_latitude, area_longitude``."""
    positioned = cells.filter(
        ~F.isnan("latitude") & ~F.isnan("longitude") & (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)
    )
    if positioned.isEmpty():
        return cells.sparkSession.createDataFrame([], AREAS)
    vectors = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(_unit_vector(positioned))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="area").fit(vectors)
    assigned = model.transform(vectors)
    centres = assigned.groupBy("area").agg(F.avg("x").alias("cx"), F.avg("y").alias("cy"), F.avg("z").alias("cz"))
    centre_lat = F.degrees(F.atan2(F.col("cz"), F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2)))
    centre_lng = F.degrees(F.atan2(F.col("cy"), F.col("cx")))
    centres = centres.select("area", centre_lat.alias("area_latitude"), centre_lng.alias("area_longitude"))
    return assigned.select("cell_id", "latitude", "longitude", F.col("area").cast("int").alias("area")).join(
        centres, "area"
    ).select("cell_id", "latitude", "longitude", "area", "area_latitude", "area_longitude")
