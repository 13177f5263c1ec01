"""Cluster scanner IPs by the ports they probe to identify families of scanning tools."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.learning.store import ModelStore
from landfall.workspace import truncate_lineage


def explode_port_probes(scans: DataFrame) -> DataFrame:
    """Explode scans into one (`ip`, `port`) row per probe, keeping duplicates."""
    return scans.select("ip", F.explode("raw_data.ports").alias("port")).dropna()


def get_top_ports(probes: DataFrame, limit: int) -> list[int]:
    """Return the `limit` most frequently probed ports. Ties go to the lower port number."""
    ranked_ports = probes.groupBy("port").count().orderBy(F.desc("count"), "port")
    return [row.port for row in ranked_ports.take(limit)]


def build_port_profiles(probes: DataFrame, ports: list[int]) -> DataFrame:
    """Return each IP's `probes` count and a `profile` array of each port's share of that count."""
    total = F.count("*")
    shares = (F.count_if(F.col("port") == port) / total for port in ports)
    return probes.groupBy("ip").agg(
        total.alias("probes"), F.array(*shares).alias("profile")
    )


def cluster_scanners(
    scans: DataFrame, store: ModelStore, num_clusters: int = 8, num_top_ports: int = 20
) -> DataFrame:
    """Assign each scanner IP a k-means `cluster` and save a report of sizes and mean profiles."""
    probes = explode_port_probes(scans)
    ports = get_top_ports(probes, num_top_ports)
    profiles = build_port_profiles(probes, ports)
    if not ports:
        return profiles.select("ip", "probes", F.lit(0).alias("cluster"))

    profiles = truncate_lineage(profiles).withColumn(
        "features", array_to_vector("profile")
    )
    # The block solver fails if there are fewer distinct profiles than clusters.
    estimator = KMeans(
        predictionCol="cluster", k=num_clusters, tol=0.01, seed=1, solver="row"
    )
    predictions = store.keep(estimator.fit(profiles)).transform(profiles)
    mean_shares = (F.avg(F.col("profile")[index]) for index in range(len(ports)))
    store.keep_report(
        predictions.groupBy("cluster").agg(
            F.count("*").alias("addresses"),
            F.map_from_arrays(F.lit(ports), F.array(*mean_shares)).alias(
                "mean_profile"
            ),
        )
    )
    return predictions.select("ip", "probes", "cluster")
