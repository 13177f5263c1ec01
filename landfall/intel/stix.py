"""Extract objects from STIX bundles and traverse their relationship graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.times import parse_instant
from landfall.operators.graphs import find_nearest_goals
from landfall.operators.joins import lookup_join
from landfall.sources.documents import parse_json_objects
from landfall.workspace import truncate_lineage


def explode_bundle_objects(bundle_files: DataFrame, fields: str) -> DataFrame:
    """Explode valid bundles into one row per object, with `file_path`, `position` and `fields`."""
    bundles = parse_json_objects(
        bundle_files, "body", f"objects array<struct<{fields}>>"
    )
    elements = F.posexplode("objects").alias("position", "object")
    return bundles.select("file_path", elements).select(
        "file_path", "position", "object.*"
    )


def get_current_objects(bundle_files: DataFrame) -> DataFrame:
    """Return the latest version of each object, with its version and delivery counts.

    Ties on `modified` go to the last delivery, ordered by file path, then by position in the file.
    """
    fields = "id string, type string, name string, pattern string, modified string, revoked boolean"
    objects = (
        explode_bundle_objects(bundle_files, fields)
        .dropna(subset=["id"])
        .withColumn("modified", parse_instant("modified"))
        .fillna({"revoked": False})
    )
    output_columns = ["type", "name", "pattern", "modified", "revoked"]
    latest = F.max_by(
        F.struct(*output_columns), F.struct("modified", "file_path", "position")
    )
    return objects.groupBy("id").agg(
        *(latest[name].alias(name) for name in output_columns),
        F.count_distinct("modified").alias("versions"),
        F.count("*").alias("deliveries"),
    )


def attribute_indicators(bundle_files: DataFrame) -> DataFrame:
    """Attribute each indicator to the intrusion set with the shortest relationship path, if any.

    An object counts as revoked if any of its versions is. Paths may pass through revoked and
    missing objects, but cannot start or end at one, or use a revoked relationship.
    """
    fields = (
        "id string, type string, revoked boolean, source_ref string, target_ref string"
    )
    versions = truncate_lineage(
        explode_bundle_objects(bundle_files, fields)
        .drop("file_path", "position")
        .dropna(subset=["id"])
        .distinct()
    )
    revoked_ids = versions.filter("revoked").select("id").distinct()
    active_objects = lookup_join(versions, revoked_ids, ["id"], "left_anti")

    def select_nodes(object_type: str) -> DataFrame:
        return active_objects.filter(F.col("type") == object_type).select(
            F.col("id").alias("node")
        )

    edges = (
        active_objects.filter(F.col("type") == "relationship")
        .select(F.col("source_ref").alias("node"), F.col("target_ref").alias("next"))
        .dropna()
    )
    nearest_intrusion_sets = find_nearest_goals(edges, select_nodes("intrusion-set"))
    return (
        select_nodes("indicator")
        .distinct()
        .join(nearest_intrusion_sets, "node", "left")
        .select(
            F.col("node").alias("indicator_id"),
            F.col("goal").alias("intrusion_set_id"),
            F.col("hops").cast("int"),
        )
    )
