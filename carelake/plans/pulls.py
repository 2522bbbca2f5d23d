"""Pull jobs over a data folder: cleaning the register and appending snapshots.

Each job takes ``(spark, root)``, where ``root`` holds the tables as
``<name>.parquet``, and returns a DataFrame. The ``*_SQL`` constants state the
same results in plain SQL over views named after the tables; tests run them
in DuckDB as an independent check.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from carelake.operators import clean as C
from carelake.operators import history as H
from carelake.operators import pulls as P
from carelake.session import scratch_path
from carelake.sinks.pull_store import PullStore, PullTarget
from carelake.sources.tables import read_table, scan_source_table, table_path

log = logging.getLogger(__name__)

REGISTER_COLUMNS = "row_id, patient_id, site_id, gender, birth_date, enrolled_on, art_number, updated_at"


def drop_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Register rows that have a patient id; unknown sites are kept."""
    return C.drop_null_keys(read_table(spark, root, "registrations"))


DROP_NULL_KEYS_SQL = "SELECT * FROM registrations WHERE patient_id IS NOT NULL"


def fill_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Every register row with a missing gender set to 'Unknown'."""
    return C.fill_defaults(read_table(spark, root, "registrations"))


FILL_DEFAULTS_SQL = """
SELECT row_id, patient_id, site_id, coalesce(gender, 'Unknown') AS gender,
       birth_date, enrolled_on, art_number, updated_at
FROM registrations"""


def cast_key(spark: SparkSession, root: str) -> DataFrame:
    """Every register row with the patient id as decimal text."""
    return C.cast_key(read_table(spark, root, "registrations"))


CAST_KEY_SQL = """
SELECT row_id, CAST(patient_id AS VARCHAR) AS patient_id, site_id, gender,
       birth_date, enrolled_on, art_number, updated_at
FROM registrations"""


def dedupe_by_key(spark: SparkSession, root: str) -> DataFrame:
    """One register row per (patient, site); the lowest row_id survives."""
    return C.dedupe_by_key(read_table(spark, root, "registrations"), order_by="row_id")


DEDUPE_BY_KEY_SQL = f"""
SELECT {REGISTER_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY patient_id, site_id ORDER BY row_id) AS rn
  FROM registrations) ranked
WHERE rn = 1"""


def next_pull_number(spark: SparkSession, root: str) -> DataFrame:
    """The number the next load into the target table will carry."""
    return P.next_pull_number(read_table(spark, root, "pull_history"))


NEXT_PULL_NUMBER_SQL = """
SELECT CAST(CASE WHEN max(pull_number) IS NULL OR max(pull_number) = 0 THEN 1
                 ELSE max(pull_number) + 1 END AS INTEGER) AS next_pull_number
FROM pull_history"""


def cleaning_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Per site: register rows kept, dropped for no id, dropped as repeats."""
    return C.cleaning_rejects(read_table(spark, root, "registrations"))


CLEANING_REJECTS_SQL = """
SELECT site_id, count(DISTINCT patient_id) AS kept_rows,
       count(*) FILTER (WHERE patient_id IS NULL) AS null_patient_rows,
       count(patient_id) - count(DISTINCT patient_id) AS duplicate_rows
FROM registrations GROUP BY site_id"""


def registration_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Patient-site keys registered more than once and whether their genders differ."""
    return C.registration_conflicts(read_table(spark, root, "registrations"))


REGISTRATION_CONFLICTS_SQL = """
SELECT patient_id, site_id, count(*) AS rows, count(DISTINCT gender) AS genders,
       bool_or(gender IS NULL) AS null_gender
FROM registrations WHERE patient_id IS NOT NULL
GROUP BY patient_id, site_id HAVING count(*) > 1"""


def multi_site_patients(spark: SparkSession, root: str) -> DataFrame:
    """Patients registered at two or more sites."""
    return C.multi_site_patients(read_table(spark, root, "registrations"))


MULTI_SITE_PATIENTS_SQL = """
SELECT patient_id, count(DISTINCT site_id) AS sites, list_sort(list(DISTINCT site_id)) AS site_ids
FROM registrations WHERE patient_id IS NOT NULL AND site_id IS NOT NULL
GROUP BY patient_id HAVING count(DISTINCT site_id) >= 2"""


def unparseable_ids(spark: SparkSession, root: str) -> DataFrame:
    """Patient id texts in the target table that are not valid numeric ids."""
    return P.unparseable_ids(read_table(spark, root, "pull_history"))


UNPARSEABLE_IDS_SQL = """
SELECT patient_id, count(*) AS rows, count(DISTINCT pull_number) AS pulls
FROM pull_history
WHERE patient_id IS NOT NULL
  AND NOT (regexp_full_match(trim(patient_id), '[0-9]+')
           AND TRY_CAST(trim(patient_id) AS BIGINT) IS NOT NULL)
GROUP BY patient_id"""


def source_table_scan(spark: SparkSession, root: str) -> DataFrame:
    """The whole register as stored, after checking the columns a pull needs."""
    return scan_source_table(spark, table_path(root, "registrations"))


SOURCE_TABLE_SCAN_SQL = "SELECT * FROM registrations"


def clean_and_stamp(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned register stamped with the target's next pull number."""
    number = P.next_pull_value(read_table(spark, root, "pull_history"))
    return P.stamp_pull(C.clean(read_table(spark, root, "registrations")), number)


CLEAN_AND_STAMP_SQL = f"""
SELECT row_id, CAST(patient_id AS VARCHAR) AS patient_id, site_id,
       coalesce(gender, 'Unknown') AS gender, birth_date, enrolled_on, art_number, updated_at,
       (SELECT CAST(CASE WHEN max(pull_number) IS NULL OR max(pull_number) = 0 THEN 1
                         ELSE max(pull_number) + 1 END AS INTEGER) FROM pull_history) AS pull_number
FROM (SELECT *, row_number() OVER (PARTITION BY patient_id, site_id ORDER BY row_id) AS rn
      FROM registrations WHERE patient_id IS NOT NULL) ranked
WHERE rn = 1"""


def pull_table(spark: SparkSession, source: DataFrame, store: PullTarget, keys: tuple[str, ...],
               table_name: str) -> tuple[int, int]:
    """Clean one source table and append it to its target as the next snapshot."""
    cleaned = C.clean(source, keys=keys)
    number, rows = store.append(cleaned)
    log.info("pulled table %s: %s rows as pull %s", table_name, rows, number)
    return number, rows


def registrations_pull(spark: SparkSession, root: str) -> DataFrame:
    """Copy the target table, append the cleaned register as a new snapshot, return the target."""
    store = PullStore.create_from(spark, scratch_path(spark, "registrations_pull"),
                                  read_table(spark, root, "pull_history"))
    source = scan_source_table(spark, table_path(root, "registrations"))
    pull_table(spark, source, store, C.DEFAULT_KEYS, "registrations")
    return store.read()


PULL_STATUS_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("status", StringType(), False),
    StructField("pull_number", IntegerType(), True),
    StructField("rows_written", LongType(), False),
    StructField("error", StringType(), True),
])


def pull_tables(spark: SparkSession, specs: list[tuple[str, DataFrame | str, PullTarget, tuple[str, ...]]]
                ) -> DataFrame:
    """Pull several tables, each into its own target with its own keys and counter.

    ``specs`` holds ``(table_name, source, target, keys)``; a source may be a
    DataFrame or a Parquet path, and source and target may also be functions that
    open them, so that a failure to do so is the table's own. A failure is reported for its table only and
    the run goes on. Returns one status row per table.
    """
    status = []
    for name, source, store, keys in specs:
        try:
            source, store = (x() if callable(x) else x for x in (source, store))
            df = scan_source_table(spark, source) if isinstance(source, str) else source
            number, rows = pull_table(spark, df, store, keys, name)
            status.append((name, "ok", number, rows, None))
        except Exception as exc:  # one table's failure must not stop the others
            log.error("pull of %s failed: %s", name, exc)
            status.append((name, "failed", None, 0, f"{type(exc).__name__}: {exc}"))
    return spark.createDataFrame(status, PULL_STATUS_SCHEMA)


def retry_failed(spark: SparkSession, specs: list[tuple], status: DataFrame) -> DataFrame:
    """Pull again only the tables of ``specs`` that failed according to an earlier run's ``status``."""
    failed = {r["table_name"] for r in status.where("status = 'failed'").collect()}  # one row per table
    return pull_tables(spark, [spec for spec in specs if spec[0] in failed])


def multi_table_pull(spark: SparkSession, root: str) -> DataFrame:
    """Pull the register into a copy of the target table and visits into a new target."""
    base = scratch_path(spark, "multi_table_pull")

    def registrations_target() -> PullStore:
        return PullStore.create_from(spark, f"{base}/registrations", read_table(spark, root, "pull_history"))

    return pull_tables(spark, [
        ("registrations", table_path(root, "registrations"), registrations_target, ("patient_id", "site_id")),
        ("encounters", table_path(root, "encounters"), PullStore(spark, f"{base}/encounters"), ("row_id",)),
    ])


MULTI_TABLE_PULL_SQL = """
SELECT 'registrations' AS table_name, 'ok' AS status,
       (SELECT CAST(CASE WHEN max(pull_number) IS NULL OR max(pull_number) = 0 THEN 1
                         ELSE max(pull_number) + 1 END AS INTEGER) FROM pull_history) AS pull_number,
       (SELECT count(*) FROM (SELECT DISTINCT patient_id, site_id FROM registrations
                              WHERE patient_id IS NOT NULL)) AS rows_written,
       CAST(NULL AS VARCHAR) AS error
UNION ALL
SELECT 'encounters', 'ok', 1,
       (SELECT count(DISTINCT row_id) FROM encounters WHERE patient_id IS NOT NULL), NULL"""


def pull_changes(register: DataFrame, target: DataFrame, changes: PullStore) -> int | None:
    """Append to ``changes`` what differs in the register since ``target``'s last full snapshot.

    Earlier changes count as part of the snapshot, so an unchanged register appends nothing. The
    full snapshots are only read. Returns the number of this pull, or None if nothing changed. A later
    full snapshot needs a number above those of all changes, as these follow it by number.
    """
    latest = F.max_by(F.struct(*register.columns), F.struct("updated_at", "row_id"))
    keyed = C.cast_key(C.drop_null_keys(register)).groupBy(
        F.col("patient_id").alias("_id"), F.col("site_id").alias("_site")).agg(latest.alias("_row"))
    cleaned = C.fill_defaults(keyed.select("_row.*"))
    snapshot = P.latest_snapshot(target)
    number = max([0, *P.top_pull_numbers(target, 1)])
    if changes.exists():
        later = changes.read().where(F.col(P.PULL_COLUMN) > number)
        snapshot = P.apply_changes(snapshot, later)
        number = max([number, *P.top_pull_numbers(later, 1)])
    written = changes.write(P.stamp_pull(P.changed_rows(cleaned, snapshot), number + 1), None)
    return number + 1 if written else None


def incremental_pull(spark: SparkSession, root: str) -> DataFrame:
    """What changed in the register since the last full snapshot, appended to a table of its own."""
    register = read_table(spark, root, "registrations")
    store = PullStore(spark, scratch_path(spark, "incremental_pull"))
    if pull_changes(register, read_table(spark, root, "pull_history"), store) is None:
        empty = P.stamp_pull(C.cast_key(register), 1).where(F.lit(False))
        return empty.select(F.lit("").alias("change"), "*")
    return store.read()


INCREMENTAL_PULL_SQL = """
WITH top AS (SELECT max(pull_number) AS n FROM pull_history),
     s AS (SELECT * FROM pull_history WHERE pull_number = (SELECT n FROM top)),
     r AS (SELECT row_id, CAST(patient_id AS VARCHAR) AS patient_id, site_id, coalesce(gender, 'Unknown') AS gender,
                  birth_date, enrolled_on, art_number, updated_at
           FROM registrations WHERE patient_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY patient_id, site_id ORDER BY updated_at DESC, row_id DESC) = 1)
SELECT c.*, CAST(coalesce((SELECT n FROM top), 0) + 1 AS INTEGER) AS pull_number
FROM (
  SELECT 'added' AS change, r.* FROM r WHERE NOT EXISTS (
    SELECT 1 FROM s WHERE s.patient_id = r.patient_id AND s.site_id IS NOT DISTINCT FROM r.site_id)
  UNION ALL
  SELECT 'changed', r.* FROM r WHERE EXISTS (
    SELECT 1 FROM s WHERE s.patient_id = r.patient_id AND s.site_id IS NOT DISTINCT FROM r.site_id
      AND (s.gender IS DISTINCT FROM r.gender OR s.birth_date IS DISTINCT FROM r.birth_date
           OR s.enrolled_on IS DISTINCT FROM r.enrolled_on OR s.art_number IS DISTINCT FROM r.art_number))
  UNION ALL
  SELECT DISTINCT 'removed', NULL, s.patient_id, s.site_id, NULL, NULL, NULL, NULL, NULL FROM s
  WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.patient_id IS NOT DISTINCT FROM s.patient_id
                                      AND r.site_id IS NOT DISTINCT FROM s.site_id)) c"""


def pull_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the latest full snapshot in the target table."""
    return P.latest_snapshot(read_table(spark, root, "pull_history"))


PULL_LATEST_SNAPSHOT_SQL = """
SELECT * FROM pull_history WHERE pull_number = (SELECT max(pull_number) FROM pull_history)"""


def pull_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and patients per pull and site in the target table."""
    return P.pull_counts(read_table(spark, root, "pull_history"))


PULL_COUNTS_SQL = """
SELECT pull_number, site_id, count(*) AS rows, count(DISTINCT patient_id) AS patients
FROM pull_history GROUP BY pull_number, site_id"""


def pull_delta(spark: SparkSession, root: str) -> DataFrame:
    """Patient-site keys added or removed between the last two pulls."""
    return P.pull_delta(read_table(spark, root, "pull_history"))


PULL_DELTA_SQL = """
WITH n AS (SELECT max(pull_number) AS n FROM pull_history),
     m AS (SELECT max(pull_number) AS m FROM pull_history WHERE pull_number < (SELECT n FROM n)),
     last_keys AS (SELECT DISTINCT patient_id, site_id FROM pull_history WHERE pull_number = (SELECT n FROM n)),
     prev_keys AS (SELECT DISTINCT patient_id, site_id FROM pull_history WHERE pull_number = (SELECT m FROM m))
SELECT patient_id, site_id, 'added' AS change FROM
  (SELECT * FROM last_keys EXCEPT SELECT * FROM prev_keys)
UNION ALL
SELECT patient_id, site_id, 'removed' AS change FROM
  (SELECT * FROM prev_keys EXCEPT SELECT * FROM last_keys)"""


REGISTRATIONS_PULL_SQL = f"""
SELECT * FROM pull_history
UNION ALL
{CLEAN_AND_STAMP_SQL}"""


def registration_versions(spark: SparkSession, root: str) -> DataFrame:
    """The details each patient's registration had, and from which pull to which."""
    return H.registration_versions(read_table(spark, root, "pull_history"))


REGISTRATION_VERSIONS_SQL = """
WITH places AS (SELECT pull_number, row_number() OVER (ORDER BY pull_number) AS place
                FROM (SELECT DISTINCT pull_number FROM pull_history WHERE pull_number IS NOT NULL)),
     held AS (SELECT DISTINCT patient_id, site_id, gender, birth_date, enrolled_on, art_number, pull_number, place
              FROM pull_history JOIN places USING (pull_number)),
     marked AS (SELECT *, coalesce(place - lag(place) OVER version > 1, true) AS starts FROM held
                WINDOW version AS (PARTITION BY patient_id, site_id, gender, birth_date, enrolled_on, art_number
                                   ORDER BY place)),
     runs AS (SELECT *, count(*) FILTER (WHERE starts) OVER (
                PARTITION BY patient_id, site_id, gender, birth_date, enrolled_on, art_number ORDER BY place) AS run
              FROM marked)
SELECT patient_id, site_id, gender, birth_date, enrolled_on, art_number,
       min(pull_number) AS first_pull, max(pull_number) AS last_pull
FROM runs GROUP BY patient_id, site_id, gender, birth_date, enrolled_on, art_number, run"""


def repair_target(target: PullStore, unusable_path: str) -> DataFrame:
    """Bring a target's patient ids into plain digits and drop repeated rows.

    Rows with an unusable id go to ``unusable_path`` (a folder that does not exist
    yet), and only then the target is replaced. Returns both, told apart by ``set_aside``.
    """
    rows = H.repair_ids(target.read())
    rows.where("set_aside").drop("set_aside").write.mode("errorifexists").parquet(unusable_path)
    target.replace(rows.where("NOT set_aside").drop("set_aside"))
    unusable = target.spark.read.parquet(unusable_path)
    return (target.read().withColumn("set_aside", F.lit(False))
            .unionByName(unusable.withColumn("set_aside", F.lit(True))))


def target_repair(spark: SparkSession, root: str) -> DataFrame:
    """Repair a copy of the target table; its rows and those set aside."""
    base = scratch_path(spark, "target_repair")
    target = PullStore.create_from(spark, f"{base}/target", read_table(spark, root, "pull_history"))
    return repair_target(target, f"{base}/unusable")


TARGET_REPAIR_SQL = r"""
WITH trimmed AS (SELECT *, regexp_replace(trim(patient_id, ' '), '\.0+$', '') AS digits FROM pull_history),
     numbered AS (SELECT *, CASE WHEN regexp_full_match(digits, '[0-9]+') THEN TRY_CAST(digits AS BIGINT) END AS id
                  FROM trimmed)
SELECT DISTINCT row_id, coalesce(CAST(id AS VARCHAR), patient_id) AS patient_id, site_id, gender, birth_date,
       enrolled_on, art_number, updated_at, pull_number, id IS NULL AS set_aside
FROM numbered"""
