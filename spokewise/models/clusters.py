"""K-means clustering for parking hubs and rider segments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.geo import has_valid_start
from spokewise.operators.joins import scalar_aggregate
from spokewise.operators.kmeans import GroupedKMeans
from spokewise.session import stash

HUBS_PER_CITY = 20
NUM_RIDER_SEGMENTS = 5
SATURDAY = 6


def parking_hubs(trips: DataFrame, max_hubs: int = HUBS_PER_CITY) -> DataFrame:
    """Cluster trip start locations into up to ``max_hubs`` hubs per city, returning each centroid and its trip count.

    Distances are planar, with longitude scaled by the cosine of the city's mean latitude.
    """
    points = stash(
        trips.filter(F.col("start_city").isNotNull() & has_valid_start())
        .groupBy("start_city", "startlat", "startlng")
        .agg(F.count("*").alias("weight"))
    )
    mean_latitude = F.sum(F.col("startlat") * F.col("weight")) / F.sum("weight")
    scales = [F.lit(1.0), F.cos(F.radians(mean_latitude))]
    city_models = GroupedKMeans("start_city", ["startlat", "startlng"], max_hubs).fit(
        points, scales
    )
    return city_models.select(
        "*", F.posexplode("centres").alias("at", "centre")
    ).select(
        "start_city",
        (F.col("at") + 1).alias("hub_no"),
        F.col("centre")[0].alias("hub_lat"),
        F.col("centre")[1].alias("hub_lng"),
        F.col("weights")[F.col("at")].alias("trips"),
        F.aggregate(
            "weights", F.lit(0).cast("long"), lambda acc, weight: acc + weight
        ).alias("city_trips"),
    )


def rider_habits(trips: DataFrame) -> DataFrame:
    """Compute each rider's trip count, days since their last trip, and shares of weekend and pass trips."""
    return (
        trips.filter(F.col("user_id").isNotNull())
        .withColumn(
            "age", F.datediff(scalar_aggregate(trips, F.max("trip_date")), "trip_date")
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("trips"),
            F.min("age").alias("idle_days"),
            F.avg((F.col("start_day") >= SATURDAY).cast("int")).alias("weekend_share"),
            F.avg((F.col("trip_payment_type") == "Pass").cast("int")).alias(
                "pass_share"
            ),
        )
    )


def cluster_riders(
    trips: DataFrame, num_segments: int = NUM_RIDER_SEGMENTS
) -> DataFrame:
    """Segment riders and return the ``rider_habits`` columns plus ``cluster_no`` (1 is the largest segment).

    Counts are log-transformed, and each of the four features is scaled by the inverse of its standard deviation.
    """
    rider_features = rider_habits(trips)
    feature_cols = ["frequency", "idleness", "weekend_share", "pass_share"]
    derived = {
        "frequency": F.log("trips"),
        "idleness": F.log1p("idle_days"),
        "everyone": F.lit(0),
        "weight": F.lit(1),
    }
    riders = stash(rider_features.withColumns(derived))
    scales = [
        F.when(F.min(name) < F.max(name), 1 / F.stddev_pop(name)).otherwise(0.0)
        for name in feature_cols
    ]
    kmeans = GroupedKMeans("everyone", feature_cols, num_segments)
    model = kmeans.fit(riders, scales)
    size_window = Window.partitionBy("everyone").orderBy(F.desc("size"), "nearest")
    cluster_sizes = model.select(
        "everyone", F.posexplode("weights").alias("nearest", "size")
    )
    cluster_ranks = cluster_sizes.select(
        "nearest", F.row_number().over(size_window).alias("cluster_no")
    )
    return (
        kmeans.assign(riders, model)
        .join(cluster_ranks, "nearest")
        .select(*rider_features.columns, "cluster_no")
    )
