"""Apache Iceberg tables. Requires the Iceberg runtime and a configured catalog.

Iceberg manages its own commits and history, so this is a thin wrapper around `DataFrame.writeTo`.
It has not been run against a real Iceberg catalog, as the test suite does not include one.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.functions.columns import named
from landfall.tables.base import BatchOrigin, StreamPosition, Table, WriteResult

_SNAPSHOT_SCHEMA = """
    snapshot_id bigint, parent_id bigint, committed_at timestamp, operation string,
    summary map<string,string>
"""
# Snapshot summary keys that store a batch's origin metadata.
_RUN_ID_KEY = "run-id"
_LOAD_STAMP_KEY = "load-stamp"
_STREAM_ID_KEY = "stream-id"
_BATCH_ID_KEY = "stream-batch-id"


def _get_summary_value(key: str) -> Column:
    return F.try_element_at("summary", F.lit(key))


def _build_snapshot_properties(origin: BatchOrigin) -> dict[str, object]:
    props = {_RUN_ID_KEY: origin.run_id, _LOAD_STAMP_KEY: origin.stamp_text}
    if origin.position:
        props |= {
            _STREAM_ID_KEY: origin.position.stream_id,
            _BATCH_ID_KEY: origin.position.batch_id,
        }
    return {
        f"snapshot-property.{key}": value
        for key, value in props.items()
        if value is not None
    }


class IcebergTable(Table):
    """A table in an Iceberg catalog, named `catalog.namespace.table`."""

    def schema(self) -> StructType | None:
        return (
            self.read().schema
            if self.spark.catalog.tableExists(self.identifier)
            else None
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.identifier)

    def history(self) -> DataFrame:
        if self.exists():
            snapshots_df = self.spark.table(f"{self.identifier}.snapshots")
        else:
            snapshots_df = self.spark.createDataFrame([], _SNAPSHOT_SCHEMA)
        return snapshots_df.withColumns(
            {
                "table_name": F.lit(self.name),
                "run_id": _get_summary_value(_RUN_ID_KEY).cast("bigint"),
                "load_stamp": _get_summary_value(_LOAD_STAMP_KEY).cast("timestamp"),
                "added_records": F.zeroifnull(
                    _get_summary_value("added-records").cast("bigint")
                ),
            }
        )

    def has_taken(self, position: StreamPosition) -> bool:
        same_stream = _get_summary_value(_STREAM_ID_KEY) == position.stream_id
        same_or_later_batch = (
            _get_summary_value(_BATCH_ID_KEY).cast("bigint") >= position.batch_id
        )
        return not self.history().filter(same_stream & same_or_later_batch).isEmpty()

    def write(
        self, batch: DataFrame, mode: str = "append", origin: BatchOrigin | None = None
    ) -> WriteResult:
        origin = origin or BatchOrigin()
        current_schema = self.schema()
        aligned_df = batch.to(self._schema_after(batch, mode, current_schema))
        observation = Observation()
        observed_df = aligned_df.observe(
            observation, F.count(F.lit(1)).alias("records")
        )

        # A load has a single load timestamp, so clustering by partition would be a wasted shuffle.
        writer = observed_df.writeTo(self.identifier).option(
            "distribution-mode", "none"
        )
        writer.options(**_build_snapshot_properties(origin))
        if current_schema is None:
            writer.using("iceberg").partitionedBy(named(self.partition_field))
            writer.tableProperty("location", self.location)
            writer.tableProperty("write.spark.accept-any-schema", "true").create()
        elif mode == "overwrite":
            writer.option("merge-schema", "true").overwritePartitions()
        else:
            writer.option("merge-schema", "true").append()

        self.spark.catalog.refreshTable(self.identifier)
        (snapshot_id,) = (
            self.history().agg(F.max_by("snapshot_id", "committed_at")).first()
        )
        operation = "create" if current_schema is None else mode
        return WriteResult(
            snapshot_id, operation, observation.get["records"], origin.elapsed_s()
        )
