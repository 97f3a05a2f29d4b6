"""Unsupervised clustering of client behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, lit

from logweir.plans.models.profiles import build_address_profiles
from logweir.sources.datasets import read_dataset
from logweir.sources.scratch import materialize, scratch_path
from logweir.sources.table import Table

FEATURES = ["log_requests", "refused_share", "non_get_share", "path_variety"]

CLUSTER_SCHEMA = "cluster_id INT, addresses BIGINT, " + ", ".join(
    f"{name} DOUBLE" for name in FEATURES
)


def with_cluster(profiles: DataFrame, clusters: int, seed: int = 0) -> DataFrame:
    """Add a k-means ``cluster_id``.

    Most addresses send few requests, so many have identical features. The model is therefore
    fitted on the distinct feature vectors, weighted by address count.
    """
    vectors = materialize(profiles.groupBy(*FEATURES).count())
    if vectors.isEmpty():
        return profiles.withColumn("cluster_id", lit(0))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    kmeans = KMeans(k=clusters, seed=seed, maxIter=100, weightCol="count")
    model = kmeans.setPredictionCol("cluster_id").fit(assembler.transform(vectors))
    return model.transform(assembler.transform(profiles)).drop("features")


def cluster_table(spark: SparkSession, work_dir: str) -> Table:
    """Return the table of cluster sizes and centroids."""
    return Table(spark, f"{work_dir}/clusters", CLUSTER_SCHEMA)


def cluster_client_behaviour(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, clusters: int = 5
) -> DataFrame:
    """Cluster addresses by request volume, 4xx rate, non-GET rate and path diversity.

    These features help separate readers, crawlers and attackers.
    """
    profiles = build_address_profiles(read_dataset(spark, data_dir, "access_points"))
    clustered = with_cluster(materialize(profiles.select("ip", *FEATURES)), clusters)
    centroids = clustered.groupBy("cluster_id").agg(
        count("*").alias("addresses"), *(avg(name).alias(name) for name in FEATURES)
    )
    cluster_table(spark, work_dir or scratch_path(spark, "behaviour")).overwrite(
        centroids
    )
    return clustered
