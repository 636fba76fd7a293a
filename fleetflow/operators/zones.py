"""Fleet zoning: k-means over devices' latest valid positions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def position_clusters(positions: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Assign each device's position to one of ``k`` zones.

    Positions are mapped to unit vectors on the sphere, so zones do not split at
    the date line; Spark ML's distributed k-means (k-means|| initialisation)
    clusters them. Returns deviceid, latitude, longitude, zone and the zone
    centre in degrees.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler
    lat, lon = F.radians("latitude"), F.radians("longitude")
    xyz = positions.select("deviceid", "latitude", "longitude",
                           (F.cos(lat) * F.cos(lon)).alias("x"),
                           (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))
    feats = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(xyz)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="zone").fit(feats)
    centres = model.clusterCenters()
    rows = [(i, float(c[0]), float(c[1]), float(c[2])) for i, c in enumerate(centres)]
    spark = positions.sparkSession
    cdf = spark.createDataFrame(rows, "zone int, cx double, cy double, cz double").select(
        "zone",
        F.degrees(F.atan2("cz", F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2))).alias("zone_latitude"),
        F.degrees(F.atan2("cy", "cx")).alias("zone_longitude"))
    assigned = model.transform(feats).select("deviceid", "latitude", "longitude",
                                             F.col("zone").cast("int").alias("zone"))
    return assigned.join(F.broadcast(cdf), "zone").select(
        "deviceid", "latitude", "longitude", "zone", "zone_latitude", "zone_longitude")
