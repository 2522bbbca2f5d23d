"""Visit jobs without a reference SQL statement, and edge cases on small made-up rows."""

from __future__ import annotations

import datetime as dt

from carelake.operators import visits as V
from carelake.plans import visits


def test_approx_distinct_within_five_percent(spark, root, duck):
    got = {r["site_id"]: r["patients_estimate"] for r in visits.approx_distinct_patients(spark, root).collect()}
    want = dict(duck.execute(
        "SELECT site_id, count(DISTINCT patient_id) FROM encounters WHERE site_id IS NOT NULL GROUP BY 1"
    ).fetchall())
    assert set(got) == set(want)
    for site, exact in want.items():
        assert abs(got[site] - exact) <= 0.05 * exact, (site, got[site], exact)


def test_overdue_prefers_booked_date_on_last_day(spark):
    d = dt.date
    rows = [  # made-up visits: two rows on the last day, one without a booking
        (1, 10, 5, d(2024, 10, 1), None),
        (2, 10, 5, d(2024, 10, 1), d(2024, 11, 1)),
        (3, 10, 5, d(2024, 9, 1), d(2024, 12, 30)),
        (4, 11, 5, d(2024, 10, 1), None),
        (5, 12, 5, d(2025, 2, 1), d(2025, 3, 1)),
        (6, 12, 5, d(2024, 1, 1), d(2024, 2, 1)),
    ]
    df = spark.createDataFrame(rows, "row_id bigint, patient_id bigint, site_id int, "
                                     "encounter_date date, next_visit_date date")
    out = {(r.patient_id, r.site_id): (r.last_visit, r.next_visit_date, r.days_overdue)
           for r in V.overdue_appointments(df, d(2024, 12, 31), 28).collect()}
    assert out == {(10, 5): (d(2024, 10, 1), d(2024, 11, 1), 60),
                   (12, 5): (d(2024, 1, 1), d(2024, 2, 1), 334)}


def test_restrict_to_sites_never_repeats_rows(spark):
    visits_df = spark.createDataFrame([(1, 5), (1, 5), (2, None), (3, 7)], "row_id bigint, site_id int")
    sites = spark.createDataFrame([(5,), (5,), (9,)], "site_id int")
    assert sorted(r.row_id for r in V.restrict_to_sites(visits_df, sites).collect()) == [1, 1]
