"""Fetching patient lists from the external API on executors, and storing the answers.

Requests are rows ``(site_id, indicator, start_date, end_date, ...)``. They are
spread over ``workers`` partitions, which caps how many calls run at once, and
each partition calls the transport once per request inside ``mapInPandas``.
A transport turns one request (a dict of its row) into a list of answers, one
per page: ``(page, status, body, error)``. Any exception becomes a stored
failed answer; nothing is retried here.

An API that says how many pages an answer has is better read with :func:`fetch_every_page`,
which spreads the pages of one long answer over all workers and can go on after a stop.

Answers must be stored (:func:`store_answers`) before they are compared: the
fetch sits in a lazy plan and would otherwise run again on every action.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from carelake.session import ship_package
from carelake.sources.tables import path_exists

Answer = tuple  # (page, status, body, error)
Transport = Callable[[dict], list]
NextPage = Callable[[dict, int, str], dict | None]
GetPage = Callable[[dict], tuple]  # a request with its page number -> (status, body, error)
AttachColumns = Callable[[DataFrame], DataFrame]

ANSWER_SCHEMA = StructType([
    StructField("response_id", LongType(), False),
    StructField("site_id", IntegerType(), True),
    StructField("indicator", StringType(), True),
    StructField("start_date", DateType(), True),
    StructField("end_date", DateType(), True),
    StructField("page", IntegerType(), True),
    StructField("status", IntegerType(), True),
    StructField("body", StringType(), True),
    StructField("error", StringType(), True),
    StructField("fetched_at", TimestampType(), False),
])
REQUEST_KEYS = ("site_id", "indicator", "start_date", "end_date")


def http_transport(url_template: str, timeout_seconds: float = 60.0,
                   headers: dict[str, str] | None = None, opener=None,
                   next_page: NextPage | None = None) -> Transport:
    """A transport fetching all pages of a request, one HTTP GET each.

    ``url_template`` is formatted with the request's fields, each URL-quoted,
    e.g. ``"https://host/patients?site={site_id}&indicator={indicator}&from={start_date}&to={end_date}"``.
    Every call has a timeout; the body is kept as text. ``opener`` (anything
    with urllib's ``open(request, timeout=...)``) defaults to urllib's own.
    ``next_page(fields, page, body)`` gives the fields for the page after a
    successful one, or None after the last; without it an answer is one page.
    """
    def get(request: dict, page: int) -> Answer:
        fields = {k: urllib.parse.quote(str(v), safe="") for k, v in request.items()}
        req = urllib.request.Request(url_template.format(**fields), headers=headers or {})
        client = opener or urllib.request.build_opener()
        try:
            with client.open(req, timeout=timeout_seconds) as resp:
                return page, resp.status, resp.read().decode("utf-8", errors="replace"), None
        except urllib.error.HTTPError as exc:
            body = exc.read().decode("utf-8", errors="replace") if exc.fp else None
            return page, exc.code, body, f"HTTP {exc.code}"
        except OSError as exc:
            if page == 1:
                raise
            return page, None, None, f"{type(exc).__name__}: {exc}"  # earlier pages are kept

    def call(request: dict) -> list[Answer]:
        answers, fields = [], request
        while fields is not None:
            answers.append(get(fields, len(answers) + 1))
            page, status, body, _ = answers[-1]
            fields = next_page(fields, page, body) if next_page and status == 200 else None
        return answers
    return call


# Answers leave a task in frames of about so many, so that it never holds more bodies than these.
ANSWERS_AT_ONCE = 50


def _answer_frame(rows: list[dict]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[f.name for f in ANSWER_SCHEMA.fields])
    return frame.astype({"page": "Int32", "status": "Int32"})


def _fetch_partition(transport: Transport) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        for request in (r for batch in batches for r in batch.to_dict("records")):
            try:
                answers = transport(request) or []
            except Exception as exc:  # a failed call is stored, never raised
                answers = [(request.get("page", 1), None, None, f"{type(exc).__name__}: {exc}")]
            for page, status, body, error in answers:
                out.append({
                    "response_id": uuid.uuid4().int >> 65,
                    **{k: request.get(k) for k in REQUEST_KEYS},
                    "page": page, "status": status, "body": body, "error": error,
                    "fetched_at": pd.Timestamp(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)),
                })
            if len(out) >= ANSWERS_AT_ONCE:
                yield _answer_frame(out)
                out = []
        yield _answer_frame(out)
    return run


def fetch_answers(requests: DataFrame, transport: Transport, workers: int = 8) -> DataFrame:
    """Call the API once per different request on the executors; one output row per answer page."""
    ship_package(requests.sparkSession)  # the calls run in Python workers
    spread = requests.dropDuplicates(list(REQUEST_KEYS)).repartition(workers)
    return spread.mapInPandas(_fetch_partition(transport), ANSWER_SCHEMA)


def store_answers(answers: DataFrame, path: str) -> None:
    """Append fetched answers to the stored answer table (Parquet) so they are fetched once."""
    answers.write.mode("append").parquet(path)


def fetch_every_page(requests: DataFrame, get_page: GetPage, path: str, workers: int = 64,
                     attach: AttachColumns | None = None, pages_field: str = "$.pages") -> DataFrame:
    """Fetch all pages of each different request and store every answer in ``path``; returns what is stored.

    Page 1 of each request comes first. Its body says at ``pages_field`` how many pages there are
    (one, if it doesn't), and those are then fetched from all workers, so a request with
    thousands of pages keeps no single worker busy. Pages that ``path`` already holds with status 200 are not
    fetched again: after a stop, the same call goes on where it ended.
    ``attach`` adds columns that a call needs, such as a site's address, to rows of request keys and ``page``.
    """
    spark = requests.sparkSession
    ship_package(spark)
    page_keys = [*REQUEST_KEYS, "page"]

    def one_page(call: dict) -> list[Answer]:
        return [(call["page"], *get_page(call))]

    def fetch_missing(pages: DataFrame) -> DataFrame:
        if path_exists(spark, path):
            pages = pages.join(spark.read.parquet(path).where("status = 200").select(*page_keys), page_keys, "left_anti")
        calls = (attach(pages) if attach else pages).repartition(workers)
        store_answers(calls.mapInPandas(_fetch_partition(one_page), ANSWER_SCHEMA), path)
        return spark.read.parquet(path)

    answers = fetch_missing(requests.select(*REQUEST_KEYS).distinct().withColumn("page", F.lit(1)))
    count = F.get_json_object("body", pages_field).try_cast("int")
    further = (answers.where((F.col("page") == 1) & (F.col("status") == 200) & (count > 1))
               .select(*REQUEST_KEYS, F.explode(F.sequence(F.lit(2), count)).alias("page")).distinct())
    return fetch_missing(further)
