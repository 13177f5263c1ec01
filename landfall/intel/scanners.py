"""Scanner IP analysis: daily churn, known service matching and point-in-time reputation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions import network
from landfall.functions.columns import evaluate_once
from landfall.functions.times import utc_day
from landfall.operators.joins import lookup_join
from landfall.operators.ordered import as_of_join


def compute_daily_changes(scans: DataFrame) -> DataFrame:
    """Count new, retained, returning and churned scanner IPs day over day."""
    ip_window = Window.partitionBy("ip").orderBy("day")
    days_since_last = F.datediff("day", F.lag("day").over(ip_window))
    days_until_next = F.datediff(F.lead("day").over(ip_window), "day")
    activity_status = (
        F.when(days_since_last.isNull(), "first_time")
        .when(days_since_last == 1, "stayed")
        .otherwise("returned")
    )
    # An IP that is inactive the next day is counted as `gone` on that next day.
    transitions = F.array(
        F.struct("day", F.col("arrival").alias("movement")),
        F.when(
            F.col("leaves"),
            F.struct(
                F.date_add("day", 1).alias("day"), F.lit("gone").alias("movement")
            ),
        ),
    )
    return (
        scans.select("ip", utc_day("seen_at").alias("day"))
        .dropna()
        .distinct()
        .withColumns(
            {"arrival": activity_status, "leaves": ~days_until_next.eqNullSafe(1)}
        )
        .select(F.inline(transitions))
        .groupBy("day")
        .agg(
            F.count_if(F.col("movement") != "gone").alias("active"),
            *(
                F.count_if(F.col("movement") == transition).alias(transition)
                for transition in ("first_time", "stayed", "returned", "gone")
            ),
        )
        .filter(F.col("active") > 0)
    )


def parse_service_networks(services: DataFrame) -> DataFrame:
    """Parse the IPv4 ranges of benign services into prefix `length`, `start` and `service`.

    If several services list the same network, the name that sorts first is used.
    """
    address = network.ipv4_number(F.substring_index("ip_range", "/", 1))
    return (
        services.filter(network.is_ipv4_range("ip_range"))
        .select(
            "name",
            address.alias("address"),
            network.prefix_length("ip_range").alias("length"),
        )
        .groupBy(
            "length",
            network.network_address(F.col("address"), F.col("length")).alias("start"),
        )
        .agg(F.min("name").alias("service"))
    )


def match_services(scans: DataFrame, networks: DataFrame) -> DataFrame:
    """Return each scanner IPv4 address with its longest prefix match in `networks`, if any.

    `networks` is the output of `parse_service_networks`. Each address is masked to every prefix
    length in use (at most 33), so the lookup is an equi-join.
    """
    prefix_lengths = networks.agg(F.collect_set("length")).scalar()
    candidates = (
        scans.groupBy("ip")
        .agg(F.count("*").alias("records"))
        .withColumn("address", evaluate_once(network.ipv4_number("ip")))
        .dropna(subset=["address"])
        .withColumn("length", F.explode_outer(prefix_lengths))
        .withColumn("start", network.network_address(F.col("address"), F.col("length")))
    )
    cidr = F.concat(network.int_to_ipv4("start"), F.lit("/"), "length").alias("network")
    network_lookup = networks.select(
        "length", "start", F.struct("length", cidr, "service").alias("match")
    )
    return (
        lookup_join(candidates, network_lookup, ["length", "start"], "left")
        .groupBy("ip", "records")
        .agg(F.max("match").alias("narrowest"))
        .select("ip", "records", "narrowest.network", "narrowest.service")
    )


def with_reputation(hits: DataFrame, scans: DataFrame) -> DataFrame:
    """Enrich each sinkhole hit with its source IP's scanner classification as of the hit time."""
    labels = (
        scans.dropna(subset=["classification"])
        .groupBy(F.col("ip").alias("src_ip"), F.col("seen_at").alias("classified_at"))
        .agg(F.min("classification").alias("classification"))
    )
    return as_of_join(
        hits, labels, ["src_ip"], row_time="hit_at", fact_time="classified_at"
    )
