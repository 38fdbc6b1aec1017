"""Customer segmentation by purchase behaviour."""

import math
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.plans.sales import purchase_profiles
from mostrador.session import stage_measured
from mostrador.settings import AS_OF
from mostrador.sources.tables import SourceTables

RFM_FEATURES = ("recency_days", "orders", "sales")
CUSTOMERS_PER_TASK = 1_000_000
MIN_TASKS = 8
SEED = 7


def customer_behaviour_clusters(
    spark: SparkSession, source: str, as_of: date = AS_OF, clusters: int = 5
) -> DataFrame:
    """Cluster customers with purchases by recency, frequency and spend (RFM), using k-means.

    The features are log-transformed and standardised. Clusters are numbered from 0 in ascending
    order of spend.
    """
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in RFM_FEATURES]
    profiles, metrics = stage_measured(
        purchase_profiles(SourceTables(spark, source), as_of),
        customers=F.count("*"),
        means=F.array(*(F.round(F.avg(value), 8) for value in log_features)),
        deviations=F.array(
            *(F.round(F.stddev_pop(value), 8) for value in log_features)
        ),
    )
    if not metrics["customers"]:
        return profiles.withColumn("cluster_no", F.lit(0))

    feature_stats = zip(
        log_features, metrics["means"], metrics["deviations"], strict=True
    )
    z_scores = [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, mean, stddev in feature_stats
    ]
    features_df = profiles.withColumn("features", array_to_vector(F.array(*z_scores)))
    # Initial centroids are sampled per partition, so reproducibility needs a deterministic layout.
    num_partitions = max(
        MIN_TASKS, math.ceil(metrics["customers"] / CUSTOMERS_PER_TASK)
    )
    training_df = features_df.repartition(
        num_partitions, "idcliente"
    ).sortWithinPartitions("idcliente")
    model = KMeans(k=clusters, seed=SEED, tol=0.01).fit(training_df)

    centroid_spends = [
        centroid[RFM_FEATURES.index("sales")] for centroid in model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spends)), key=centroid_spends.__getitem__
    )
    cluster_no = (
        F.array_position(F.lit(clusters_by_spend), F.col("prediction")).cast("int") - 1
    )
    return model.transform(features_df).select(
        *profiles.columns, cluster_no.alias("cluster_no")
    )
