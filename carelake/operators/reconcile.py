"""Reconciling the patient ids an external API reports with those in the register.

A request is one ``(site_id, indicator, start_date, end_date)``; its stored
answers (pages and attempts) are rows of a responses table. An answer is
usable when its status is 200 and its body is one valid JSON document. A
request with at least one usable answer is compared, even when its answers
list no ids; a request without one is a failure to fetch again.

API ids are never NULL, so equality (anti) joins on (site, id) compare the
two sides exactly, including a NULL register id, which simply never matches.
No step loops over sites.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from carelake.functions.ids import id_value, is_json_document, json_id_texts
from carelake.operators.history import repair_ids
from carelake.operators.pulls import PULL_COLUMN
from carelake.session import checkpoint_root, ship_package

REQUEST_KEYS = ("site_id", "indicator", "start_date", "end_date")
SITE = "site_id"
PATIENT = "patient_id"
MISSING_FROM_DB = "missing_from_db"
MISSING_FROM_API = "missing_from_api"
# A site's register ids are paired with its requests in this many groups, so that a large site has many tasks.
GROUPS_PER_SITE = 32


def successful_responses(responses: DataFrame) -> DataFrame:
    """Every answer once, flagged ``ok`` for status 200; failures are kept, not dropped."""
    return responses.select("response_id", *REQUEST_KEYS, "page", "status",
                            (F.col("status") == 200).alias("ok"))


def with_validity(responses: DataFrame) -> DataFrame:
    """Add ``valid_json`` (body is one JSON document) and ``usable`` (also status 200).

    Answers that already carry both flags are returned as they are.
    """
    if {"valid_json", "usable"} <= set(responses.columns):
        return responses
    ship_package(responses.sparkSession)  # the check runs in Python workers
    valid = F.coalesce(is_json_document(F.col("body")), F.lit(False))
    return (responses.withColumn("valid_json", valid)
            .withColumn("usable", (F.col("status") == 200) & F.col("valid_json")))


def checked_answers(responses: DataFrame) -> DataFrame:
    """The answers with their validity flags, checked once and checkpointed.

    A comparison reads the answers in several branches (ids, compared
    requests, counts); the checkpoint stores the flagged answers in the
    shared checkpoint folder so the JSON check runs once and the lineage is cut.
    """
    checkpoint_root(responses.sparkSession)  # fails clearly when no shared folder is set
    return with_validity(responses).checkpoint(eager=True)


def json_payload_check(responses: DataFrame) -> DataFrame:
    """Per answer: whether its body is one valid JSON document and whether it is usable."""
    return with_validity(responses).select("response_id", "status", "valid_json", "usable")


def listed_numbers(responses: DataFrame) -> DataFrame:
    """Every different number that a usable answer lists as an id, from one scan of the bodies.

    ``patient_id`` holds it where it fits a signed 64-bit integer. Otherwise ``patient_id`` is
    NULL and ``long_number`` holds the digits; the answer's other ids are not affected.
    Numbers are found with JVM regular expressions and made distinct inside each row, so this
    step needs no shuffle. Store the result when both kinds are wanted.
    """
    value = lambda t: t.try_cast("bigint")
    number = lambda v, t: F.struct(v.cast("bigint").alias(PATIENT), t.cast("string").alias("long_number"))
    # Texts and integers are made distinct by hash; structs would be compared each with all others.
    listed = (with_validity(responses).where("usable")
              .select("response_id", *REQUEST_KEYS, F.array_distinct(json_id_texts("body")).alias("_texts")))
    ids = F.filter(F.array_distinct(F.transform("_texts", value)), lambda v: v.isNotNull())
    long = F.filter("_texts", lambda t: value(t).isNull())
    numbers = F.concat(F.transform(ids, lambda v: number(v, F.lit(None))), F.transform(long, lambda t: number(F.lit(None), t)))
    return (listed.select("response_id", *REQUEST_KEYS, F.explode(numbers).alias("_number"))
            .select("response_id", *REQUEST_KEYS, "_number.*"))


def response_ids(responses: DataFrame) -> DataFrame:
    """(response_id, request keys, patient_id) for every distinct id in each usable answer."""
    return listed_numbers(responses).where(F.col(PATIENT).isNotNull()).drop("long_number")


def long_numbers(responses: DataFrame) -> DataFrame:
    """(response_id, request keys, long_number): numbers listed as ids that 64 bits can't hold."""
    return listed_numbers(responses).where(F.col(PATIENT).isNull()).drop(PATIENT)


def api_patient_ids(responses: DataFrame) -> DataFrame:
    """Distinct ids per request over all its usable pages and attempts."""
    return response_ids(responses).select(*REQUEST_KEYS, PATIENT).distinct()


def request_status(responses: DataFrame) -> DataFrame:
    """Per request: usable answers, attempts, and the status and error of its latest answer."""
    latest = F.max_by(F.struct("status", "error"), F.struct("fetched_at", "response_id"))
    return (with_validity(responses)
            .groupBy(*REQUEST_KEYS)
            .agg(F.count_if("usable").alias("usable_answers"),
                 F.count(F.lit(1)).alias("attempts"),
                 latest.alias("_latest")))


def comparable_requests(responses: DataFrame) -> DataFrame:
    """Requests with at least one usable answer, with usable and total answer counts."""
    return (request_status(responses).where(F.col("usable_answers") > 0)
            .select(*REQUEST_KEYS, "usable_answers", "attempts"))


def failed_requests(responses: DataFrame) -> DataFrame:
    """Requests without a usable answer, with attempts and their latest status and error."""
    return (request_status(responses).where(F.col("usable_answers") == 0)
            .select(*REQUEST_KEYS, "attempts",
                    F.col("_latest.status").alias("last_status"),
                    F.col("_latest.error").alias("last_error")))


def register_ids(register: DataFrame, site: str = SITE, id_column: str = PATIENT) -> DataFrame:
    """Distinct (site, id) pairs of the register as bigint ids; a NULL id is one value per site.

    A text id column (as a pull target stores it) is read with the same rule
    as the unparseable-id report: digits, outer spaces allowed, within 64 bits.
    Texts breaking it are left out here (that report lists them) rather than
    failing the job or posing as NULL.
    """
    rows = register.where(F.col(site).isNotNull())
    if isinstance(register.schema[id_column].dataType, StringType):
        value = id_value(id_column)
        rows = rows.where(F.col(id_column).isNull() | value.isNotNull())
    else:
        value = F.col(id_column).cast("bigint")
    return rows.select(F.col(site).alias(SITE), value.alias(PATIENT)).distinct()


def missing_from_db(responses: DataFrame, register: DataFrame, site: str = SITE,
                    id_column: str = PATIENT) -> DataFrame:
    """API ids of each compared request that the register does not hold for its site.

    An anti join on (site, id): API ids are never NULL, so a plain equality
    join is exact, and nothing is paired with the register's other ids.
    """
    api = api_patient_ids(responses)
    held = register_ids(register, site, id_column).select(F.col(SITE).alias("_site"), F.col(PATIENT).alias("_pid"))
    same = (F.col(SITE) == F.col("_site")) & (F.col(PATIENT) == F.col("_pid"))
    return api.join(held, same, "left_anti").select(*REQUEST_KEYS, PATIENT)


def missing_from_api(responses: DataFrame, register: DataFrame, site: str = SITE,
                     id_column: str = PATIENT, describe: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Register ids of each compared request's site that its answers do not list.

    The output can be as large as every compared request times its site's distinct register
    ids (a request with no ids misses them all). So all joins come before that pairing: each
    register id first learns which requests list it, and the pairs are written as they
    arise, without being shuffled or sorted. A NULL register id never matches an API id, so
    it is listed once, as it should be. ``describe`` may add columns to the (site, id) rows
    before they are paired.
    """
    request = F.struct(*REQUEST_KEYS[1:])
    listed = api_patient_ids(responses).groupBy(SITE, PATIENT).agg(F.collect_list(request).alias("_listed"))
    held = register_ids(register, site, id_column).join(listed, [SITE, PATIENT], "left")
    if describe:
        held = describe(held)
    more = [c for c in held.columns if c not in (SITE, PATIENT, "_listed")]
    compared = (comparable_requests(responses).select(*REQUEST_KEYS)
                .withColumn("_group", F.explode(F.sequence(F.lit(0), F.lit(GROUPS_PER_SITE - 1)))))
    group = F.pmod(F.hash(PATIENT), F.lit(GROUPS_PER_SITE))
    return (held.withColumn("_group", group).join(compared, [SITE, "_group"])
            .where(~F.coalesce(F.array_contains("_listed", request), F.lit(False)))
            .select(*REQUEST_KEYS, PATIENT, *more))


def reconcile(responses: DataFrame, register: DataFrame, site: str = SITE, id_column: str = PATIENT,
              describe: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Ids found on one side only, per compared request, tagged with the side they miss from.

    ``describe`` may add columns that depend on the site and id alone.
    """
    api_only = missing_from_db(responses, register, site, id_column)
    return ((describe(api_only) if describe else api_only).withColumn("side", F.lit(MISSING_FROM_DB))
            .unionByName(missing_from_api(responses, register, site, id_column, describe)
                         .withColumn("side", F.lit(MISSING_FROM_API))))


def diff_summary(responses: DataFrame, register: DataFrame, site: str = SITE,
                 id_column: str = PATIENT) -> DataFrame:
    """Per compared request: distinct ids on each side and how many miss each way (0 included).

    Counted without listing the differences: the ids both sides hold are
    found with one join on (site, id), and each side's missing count is its
    size less that match count.
    """
    compared = comparable_requests(responses).select(*REQUEST_KEYS)
    api = api_patient_ids(responses)
    held = register_ids(register, site, id_column)
    api_counts = api.groupBy(*REQUEST_KEYS).agg(F.count(F.lit(1)).alias("api_ids"))
    db_counts = held.groupBy(SITE).agg(F.count(F.lit(1)).alias("db_ids"))
    matched = (api.join(held.select(F.col(SITE).alias("_site"), F.col(PATIENT).alias("_pid")),
                        (F.col(SITE) == F.col("_site")) & (F.col(PATIENT) == F.col("_pid")))
               .groupBy(*REQUEST_KEYS).agg(F.count(F.lit(1)).alias("_matched")))
    keys: Sequence[str] = list(REQUEST_KEYS)
    counts = (compared.join(api_counts, keys, "left").join(db_counts, SITE, "left").join(matched, keys, "left")
              .select(*REQUEST_KEYS,
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("api_ids", "db_ids", "_matched")]))
    return counts.select(*REQUEST_KEYS, "api_ids", "db_ids",
                         (F.col("api_ids") - F.col("_matched")).alias(MISSING_FROM_DB),
                         (F.col("db_ids") - F.col("_matched")).alias(MISSING_FROM_API))


def request_outcomes(responses: DataFrame, register: DataFrame, site: str = SITE,
                     id_column: str = PATIENT) -> DataFrame:
    """Per request: its status, the pages answered, and how many ids miss each way.

    A page counts as answered once any attempt at it is usable. Requests with a page that was
    never answered are not compared, since their missing ids would be wrong: they keep the status of that
    page and have NULL in ``api_ids`` and both missing counts.
    """
    checked = checked_answers(responses)
    keys = list(REQUEST_KEYS)
    best = F.max_by(F.struct("status", "usable"), F.struct("usable", "fetched_at", "response_id"))
    outcomes = (checked.groupBy(*keys, "page").agg(best.alias("_best"))
                .groupBy(*keys).agg(F.bool_and("_best.usable").alias("_complete"), F.count_if("_best.usable").alias("pages"),
                                    F.max(F.when(~F.col("_best.usable"), F.col("_best.status"))).alias("_failure")))
    complete = checked.join(outcomes.where("_complete").select(*keys), keys, "left_semi")
    return (outcomes.join(diff_summary(complete, register, site, id_column), keys, "left")
            .select(*keys, F.when(F.col("_complete"), F.lit(200)).otherwise(F.col("_failure")).alias("status"), "pages",
                    "api_ids", MISSING_FROM_DB, MISSING_FROM_API))


def trace_mismatches(responses: DataFrame, register: DataFrame, visits: DataFrame, target: DataFrame) -> DataFrame:
    """The rows of ``reconcile`` with where else their ids occur.

    ``visits_in_period`` counts the id's visits at the site within the request's dates, ``other_sites`` the
    other sites that have it registered, and ``last_pull`` is the latest pull of ``target`` that holds
    it for the site. Every row stays; an id found nowhere, or a NULL one, has 0, 0 and NULL.
    """
    def of_patient(df: DataFrame) -> DataFrame:
        return df.where(F.col(PATIENT).isNotNull() & F.col(SITE).isNotNull())

    # Visits are counted per day, so a placeholder id has no more entries than there are days.
    days = (of_patient(visits).select("row_id", SITE, PATIENT, "encounter_date").distinct()
            .groupBy(SITE, PATIENT, "encounter_date").agg(F.count(F.lit(1)).alias("visits"))
            .groupBy(SITE, PATIENT).agg(F.collect_list(F.struct("encounter_date", "visits")).alias("_days")))
    sites = (of_patient(register).select(SITE, PATIENT).distinct().groupBy(PATIENT)
             .agg(F.count(F.lit(1)).alias("_sites")))
    pulls = (of_patient(repair_ids(target.select(SITE, PATIENT, PULL_COLUMN)).where("NOT set_aside"))
             .groupBy(SITE, F.col(PATIENT).cast("bigint").alias(PATIENT)).agg(F.max(PULL_COLUMN).alias("last_pull")))

    def describe(ids: DataFrame) -> DataFrame:
        return ids.join(sites, PATIENT, "left").join(days, [SITE, PATIENT], "left").join(pulls, [SITE, PATIENT], "left")

    within = F.filter("_days", lambda d: d["encounter_date"].between(F.col("start_date"), F.col("end_date")))
    counted = F.aggregate(within, F.lit(0).cast("bigint"), lambda total, d: total + d["visits"])
    # An id that the API lacks is registered at the request's own site, which is not another one.
    own = F.when(F.col("side") == MISSING_FROM_API, 1).otherwise(0)
    return (reconcile(responses, register, describe=describe)
            .select(*REQUEST_KEYS, PATIENT, "side", F.coalesce(counted, F.lit(0)).alias("visits_in_period"),
                    F.coalesce(F.col("_sites") - own, F.lit(0)).cast("bigint").alias("other_sites"), "last_pull"))
