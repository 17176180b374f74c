"""Customer segmentation by recency, frequency and monetary value (RFM) using k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.orders import has_status
from orderhouse.runtime import materialize

_RFM_COLUMNS = ("recency_days", "order_count", "total_amount")
_MAX_ITERATIONS = 1000
_MAX_STARTS = 10


def customer_activity(facts: DataFrame) -> DataFrame:
    """Compute each customer's recency, order count and total amount from completed orders.

    Recency is measured in days relative to the latest order of any status, not the current date.
    """
    max_order_date = facts.agg(F.max("order_date")).scalar()
    return (
        facts.filter(has_status("completed"))
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count("*").alias("order_count"),
            F.sum("amount").alias("total_amount"),
        )
        .withColumn("recency_days", F.datediff(max_order_date, "last_order_date"))
        .select("customer_id", *_RFM_COLUMNS)
    )


def segment_customers(facts: DataFrame, segments: int = 5) -> DataFrame:
    """Assign each purchasing customer a ``segment``, numbered from 0 by ascending spending.

    The RFM features are heavy-tailed, so they are log-transformed and standardised.
    """
    customers = materialize(customer_activity(facts), "customer-activity")
    with_features = customers.withColumn("point", _standardised_features(customers))
    # Many customers share a feature vector, so train on distinct points weighted by count.
    points = materialize(with_features.groupBy("point").count(), "customer-points")
    point_count = points.count()
    if point_count < 2:
        return customers.withColumn("segment", F.lit(0))

    features = array_to_vector(F.col("point"))
    model = _fit_kmeans(
        points.withColumn("features", features), min(segments, point_count)
    )
    centroids = model.clusterCenters()
    clusters_by_spending = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][-1]
    )
    segment = (
        F.array_position(F.lit(clusters_by_spending), F.col("prediction")).cast("int")
        - 1
    )
    clustered = model.transform(with_features.withColumn("features", features))
    return clustered.select(*customers.columns, segment.alias("segment"))


def _standardised_features(customers: DataFrame) -> Column:
    log_cols = [F.log1p(F.greatest(name, F.lit(0))) for name in _RFM_COLUMNS]
    stats = customers.agg(
        *(F.struct(F.avg(x), F.stddev_pop(x)) for x in log_cols)
    ).first()
    scaled = [
        (x - mean) / stddev if stddev else F.lit(0.0)
        for x, (mean, stddev) in zip(log_cols, stats)
    ]
    return F.array(*scaled)


def _fit_kmeans(points: DataFrame, k: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed if it does not converge or leaves a cluster empty.

    Raises:
        RuntimeError: No attempt converged with ``k`` non-empty clusters.
    """
    k_means = KMeans(k=k, weightCol="count", maxIter=_MAX_ITERATIONS)
    for seed in range(_MAX_STARTS):
        model = (
            k_means.setSeed(seed)
            .setInitMode("random" if seed else "k-means||")
            .fit(points)
        )
        non_empty_count = sum(size > 0 for size in model.summary.clusterSizes)
        if non_empty_count == k and model.summary.numIter < _MAX_ITERATIONS:
            return model
    raise RuntimeError(
        f"K-means did not settle on {k} segments in {_MAX_STARTS} starts."
    )
