"""Per-site daily visit and patient counts kept current while visit rows stream in.

Two native streaming queries read the same landing folder; each is a
de-duplication feeding a per-(site, day) count in update mode:

- visits: re-sent copies collapse by ``row_id`` (watermarked on
  ``recorded_at``, as in the streaming pull; copies share their original's
  ``recorded_at``), then each new visit adds one to its day;
- patients: a patient counts once per (site, day). This key is not ordered by
  arrival (a visit may be recorded months later), so its de-duplication keeps
  every seen triple: exact counts with late rows need that state, and it is
  no larger than the distinct (site, day, patient) triples.

Each micro-batch's updated totals go to ``<kind>/batch_id=<n>/attempt=<id>``.
A batch replayed after a restart recomputes the same totals from the same
offsets and state, so any attempt of a batch is as good as another and
nothing needs deleting; the checkpoints hold offsets and state.
:func:`read_daily_counts` takes, per (site, day), the latest total of each kind.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

DAY_KEYS = ("site_id", "encounter_date")


def visit_count_updates(stream: DataFrame) -> DataFrame:
    """Updated distinct-visit totals per (site, day)."""
    unique = (stream.select("row_id", *DAY_KEYS)
              .dropDuplicates(["row_id"]))
    return unique.groupBy(*DAY_KEYS).agg(F.count(F.lit(1)).alias("visits"))


def patient_count_updates(stream: DataFrame) -> DataFrame:
    """Updated distinct-patient totals per (site, day)."""
    unique = (stream.where(F.col("patient_id").isNotNull())
              .select(*DAY_KEYS, "patient_id")
              .dropDuplicates([*DAY_KEYS, "patient_id"]))
    return unique.groupBy(*DAY_KEYS).agg(F.count(F.lit(1)).alias("patients"))


@dataclass
class DailyCountQueries:
    """The two running queries that keep the daily counts."""
    visits: StreamingQuery
    patients: StreamingQuery

    def awaitTermination(self) -> None:
        """Wait until both queries have stopped."""
        self.visits.awaitTermination()
        self.patients.awaitTermination()

    def stop(self) -> None:
        """Stop both queries; their checkpoints let them resume later."""
        self.visits.stop()
        self.patients.stop()


def _start(updates: DataFrame, target: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex[:12]
        batch.write.mode("errorifexists").parquet(f"{target}/batch_id={batch_id}/attempt=A{attempt}")

    writer = (updates.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_daily_counts(spark: SparkSession, landing: str, schema: StructType, target: str,
                       checkpoint: str, files_per_batch: int | None = None,
                       available_now: bool = True) -> DailyCountQueries:
    """Start keeping the daily counts of the visits landing in ``landing`` under ``target``."""
    def source() -> DataFrame:
        reader = spark.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(landing)

    return DailyCountQueries(
        visits=_start(visit_count_updates(source()), f"{target}/visits",
                      f"{checkpoint}/visits", available_now),
        patients=_start(patient_count_updates(source()), f"{target}/patients",
                        f"{checkpoint}/patients", available_now),
    )


def _latest(spark: SparkSession, path: str, column: str) -> DataFrame:
    updates = spark.read.parquet(path)
    latest = F.struct(F.col("batch_id").cast("bigint"), F.col("attempt").cast("string"))
    return updates.groupBy(*DAY_KEYS).agg(F.max_by(column, latest).alias(column))


def read_daily_counts(spark: SparkSession, target: str) -> DataFrame:
    """The current counts per (site, day); a day whose visits have no patient id counts 0 patients."""
    visits = _latest(spark, f"{target}/visits", "visits")
    patients = _latest(spark, f"{target}/patients", "patients").select(
        F.col("site_id").alias("_site"), F.col("encounter_date").alias("_day"), "patients")
    same_day = F.col("site_id").eqNullSafe(F.col("_site")) & (F.col("encounter_date") == F.col("_day"))
    return (visits.join(patients, same_day, "left")
            .select(*DAY_KEYS, F.col("visits").cast("bigint").alias("visits"),
                    F.coalesce("patients", F.lit(0)).cast("bigint").alias("patients")))
