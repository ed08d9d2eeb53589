"""Change routing straight from message-topic records.

A topic record carries no change-log position: of two changes of a row, the later is the one
with the larger timestamp, then partition, then offset. Facts go to keyed records per topic,
so that all changes of a row stay in order downstream; dimensions keep their latest rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemart.operators import cdc
from tidemart.streaming.jobs import start
from tidemart.streaming.sinks import append_batch, read_merged, read_table

#: A record as a topic delivers it.
RECORDS = "value string, partition int, offset long, timestamp timestamp"

_POSITION = "struct<timestamp:timestamp,partition:int,offset:bigint>"
_FACTS = "topic string, key string, value string, source_partition int, source_offset long"
_DIMENSIONS = f"table_name string, id long, seq {_POSITION}, op string, data string"


def positioned(records: DataFrame) -> DataFrame:
    """``records`` in the shape of change-log rows; ``seq`` is their timestamp, partition and offset."""
    return records.select(F.struct("timestamp", "partition", "offset").alias("seq"), F.col("timestamp").alias("arrived_at"), "value")


def keyed_facts(facts: DataFrame) -> DataFrame:
    """Routed ``facts`` as topic records, keyed by the text of their row's id (null without one)."""
    return facts.select(
        F.col("route").alias("topic"), F.from_json("data", "id string")["id"].alias("key"), F.col("data").alias("value"),
        F.col("seq.partition").alias("source_partition"), F.col("seq.offset").alias("source_offset"),
    )


def route_records(
    records: DataFrame, read_routes: Callable[[], DataFrame], facts_table: str, dims_table: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Route a stream of topic records (value, partition, offset, timestamp).

    Fact records go to ``facts_table``, partitioned by topic; dimension rows are merged into
    ``dims_table``, partitioned by table. A replayed batch replaces its own output.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        routed = cdc.route(cdc.normalize(cdc.parse_changes(positioned(batch))), read_routes()).persist()
        try:
            append_batch(keyed_facts(cdc.facts(routed)), facts_table, "topic", batch_id)
            append_batch(cdc.dimensions(cdc.dimension_changes(routed)), dims_table, "table_name", batch_id)
        finally:
            routed.unpersist()

    return start(records, handle, checkpoint, "change_topics", once)


def delivered(spark: SparkSession, facts_table: str, dims_table: str) -> DataFrame:
    """All fact records, and the latest dimension rows under ``DIM:<TABLE>``, with the place of the record behind each."""
    facts = read_table(spark, facts_table, _FACTS)
    facts = spark.createDataFrame([], _FACTS) if facts is None else facts
    dims = read_merged(spark, dims_table, _DIMENSIONS, ["table_name", "id"], ["seq"], largest=True)
    dims = spark.createDataFrame([], _DIMENSIONS) if dims is None else dims
    rows = dims.select(
        F.concat(F.lit("DIM:"), F.upper("table_name")).alias("topic"), F.col("id").cast("string").alias("key"), F.col("data").alias("value"),
        F.col("seq.partition").alias("source_partition"), F.col("seq.offset").alias("source_offset"),
    )
    return facts.select(*rows.columns).unionByName(rows)
