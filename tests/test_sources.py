"""The API fetch with made-up transports."""

from __future__ import annotations

import datetime as dt

from carelake.plans.reconcile import fetch_and_compare
from carelake.sources.api import fetch_answers, fetch_every_page

REQUESTS = "site_id int, indicator string, start_date date, end_date date"


def test_fetch_calls_once_per_request_and_keeps_failures(spark):
    reqs = spark.createDataFrame(
        [(site, "TX_NEW", dt.date(2024, 1, 1), dt.date(2024, 3, 31)) for site in (1, 2, 3)], REQUESTS)

    def fake_api(request):  # made-up API: site 2 fails, site 3 answers in two pages
        if request["site_id"] == 2:
            raise TimeoutError("no answer")
        if request["site_id"] == 3:
            return [(1, 200, '{"patients": [1]}', None), (2, 200, '{"patients": [2]}', None)]
        return [(1, 200, '{"patients": []}', None)]

    got = sorted((r.site_id, r.page, r.status, r.error is not None)
                 for r in fetch_answers(reqs, fake_api, workers=3).collect())
    assert got == [(1, 1, 200, False), (2, 1, None, True), (3, 1, 200, False), (3, 2, 200, False)]


class FakeResponse:
    """A made-up HTTP answer."""

    def __init__(self, status, body):
        self.status, self._body = status, body

    def read(self):
        return self._body.encode()

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


class FakeOpener:
    """Stands in for urllib's opener: records calls, answers site 2 with an HTTP 503."""

    def __init__(self):
        self.calls = []

    def open(self, req, timeout=None):
        import io
        import urllib.error

        self.calls.append((req.full_url, timeout))
        if "site=2" in req.full_url:
            raise urllib.error.HTTPError(req.full_url, 503, "unavailable", {}, io.BytesIO(b"<html>busy</html>"))
        return FakeResponse(200, '{"patients": [1, 2]}')


def test_http_transport_quotes_fields_times_out_and_keeps_errors():
    from carelake.sources.api import http_transport

    opener = FakeOpener()
    call = http_transport("https://api.example/patients?site={site_id}&indicator={indicator}",
                          timeout_seconds=5, opener=opener)
    assert call({"site_id": 1, "indicator": "TX NEW&x"}) == [(1, 200, '{"patients": [1, 2]}', None)]
    assert call({"site_id": 2, "indicator": "TX_NEW"}) == [(1, 503, "<html>busy</html>", "HTTP 503")]
    assert opener.calls[0] == ("https://api.example/patients?site=1&indicator=TX%20NEW%26x", 5)


def paged_api(fails: bool):
    """A made-up API: site 1 has three pages, site 2 one, site 3 is unknown; page 3 fails at first."""
    def get_page(call):
        if call["site_id"] == 3:
            return 404, None, "HTTP 404"
        if call["page"] == 3 and fails:
            raise TimeoutError("no answer")
        pages = {1: 3, 2: 1}[call["site_id"]]
        return 200, f'{{"patients": [{call["page"]}, {call["token"]}], "pages": {pages}}}', None
    return get_page


def test_every_page_is_fetched_once_and_a_stopped_fetch_goes_on(spark, tmp_path):
    period = (dt.date(2024, 1, 1), dt.date(2024, 3, 31))
    requests = spark.createDataFrame([(site, "TX_NEW", *period) for site in (1, 1, 2, 3)], REQUESTS)
    tokens = spark.createDataFrame([(1, 70), (2, 80), (3, 90)], "site_id int, token int")
    attach = lambda calls: calls.join(tokens, "site_id")
    path = f"{tmp_path}/answers"
    first = fetch_every_page(requests, paged_api(True), path, 3, attach)
    assert sorted((r.site_id, r.page, r.status) for r in first.collect() if r.status) == \
        [(1, 1, 200), (1, 2, 200), (2, 1, 200), (3, 1, 404)]
    assert [(r.site_id, r.page, r.error) for r in first.where("status IS NULL").collect()] == \
        [(1, 3, "TimeoutError: no answer")]

    register = spark.createDataFrame([(1, 1), (1, 5), (2, 1), (2, 80)], "site_id int, patient_id long")
    found = fetch_and_compare(requests, register, paged_api(False), path, 3, attach)
    assert {r.site_id: tuple(r)[4:] for r in found.collect()} == {
        1: (200, 3, 4, 3, 1), 2: (200, 1, 2, 0, 0), 3: (404, 0, None, None, None)}
    stored = spark.read.parquet(path).where("status = 200").groupBy("site_id", "page").count().collect()
    assert all(r["count"] == 1 for r in stored) and len(stored) == 4
