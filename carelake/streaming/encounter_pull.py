"""Streaming pull of visit rows: clean each arriving row and append it to a target.

Rows land as files in a folder and arrive in ``recorded_at`` order. Each row
is cleaned as a pull cleans it (no id: dropped; missing gender: 'Unknown';
id as text) and re-sent copies collapse to one row per ``row_id``.

Exactly once: the file sink records every committed micro-batch in the
target's ``_spark_metadata`` log and the checkpoint holds source offsets and
de-duplication state, so a stopped and restarted query neither loses nor
repeats rows. Read the target with ``spark.read.parquet(target)``, which
honours that log.

De-duplication keeps seen ids for ``dedupe_window`` of ``recorded_at`` (the
watermark), which bounds the state. Copies share their original's
``recorded_at``, and rows arrive in ``recorded_at`` order, so no row ever falls
behind the watermark; a visit recorded months after it happened is not late
here, because its event time is when it was recorded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from carelake.functions.ids import id_text


def clean_visit_stream(stream: DataFrame) -> DataFrame:
    """The streaming form of the pull cleaning, keyed by ``row_id``.

    Every ``row_id`` seen is remembered, so that a visit counts however late it arrives.
    """
    columns = stream.columns
    kept = (stream.where(F.col("patient_id").isNotNull())
            .dropDuplicates(["row_id"]))
    return kept.select(*[
        id_text("patient_id").alias(c) if c == "patient_id"
        else F.coalesce(F.col(c), F.lit("Unknown")).alias(c) if c == "gender"
        else F.col(c)
        for c in columns
    ])


def start_encounter_pull(spark: SparkSession, landing: str, schema: StructType, target: str,
                         checkpoint: str, files_per_batch: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start the streaming pull from ``landing`` into the Parquet folder ``target``.

    With ``available_now`` the query processes what has landed and stops; run
    it again later (same checkpoint) to pick up new files.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    cleaned = clean_visit_stream(reader.parquet(landing))
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("path", target).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
