"""Outbreaks over New Year, exact equality with the alarm limit, and estimates that use no later report."""

import datetime as dt

from vitalis.plans import alerts
from vitalis.sources.tables import CASE_REPORTS

WEEKLY = "provincia int, deptos string, anio int, semana int, casos long"


def dense(counts, provincia=30, deptos="008"):
    """Two made-up years of weekly cases: one, but for the weeks given by their place from 0."""
    return [(provincia, deptos, 2022 + at // 52, at % 52 + 1, counts.get(at, 1)) for at in range(104)]


def test_an_outbreak_runs_over_new_year(spark):
    rows = dense({51: 9, 52: 30, 53: 30}) + dense({5: 1000}, deptos="015") + dense({20: 5}, provincia=82)
    found = sorted(map(tuple, alerts.outbreaks(spark.createDataFrame(rows, WEEKLY)).collect()))
    assert found == [(30, "008", 2022, 52, 2023, 2, 3, 69, 30, 2023, 1), (82, "008", 2022, 21, 2022, 21, 1, 5, 5, 2022, 21)]


def test_a_week_exactly_at_the_limit_is_no_alarm(spark):
    base = {20 + i: v for i, v in enumerate([2, 2, 2, 5, 5, 5, 7])}  # mean 4, squares of deviations 24, variance 4: limit 10
    for casos, alarms in ((10, 0), (11, 1)):
        rows = spark.createDataFrame(dense(base | {29: casos}), WEEKLY)
        assert alerts.outbreaks(rows).where("anio_inicio = 2022 and semana_inicio = 30").count() == alarms


def test_estimates_use_no_report_from_their_date_or_later(spark):
    start = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)  # a Sunday, on which week 1 of 2023 starts

    def reports(last):
        """Made-up weekly reports: of each week's ten cases six come within a week and four in the third."""
        rows = []
        for week in range(1, 53):
            for days, cases in ((3, 6), (15, 4)):
                when = start + dt.timedelta(days=7 * (week - 1) + days)
                if when < last:
                    rows.append((30, "008", 2023, week, 5, "x", "Dengue", cases, "a", when))
        return spark.createDataFrame(rows, CASE_REPORTS)

    date = dt.date(2023, 12, 31)  # week 1 of 2024 starts on this day
    now = {r.edad: r for r in alerts.nowcasts(reports(dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc))).where(f"fecha = '{date}'").collect()}
    then = {r.edad: r for r in alerts.nowcasts(reports(dt.datetime(2023, 12, 31, tzinfo=dt.timezone.utc))).where(f"fecha = '{date}'").collect()}
    assert (now[1].inicio, now[1].conocidos, now[1].completitud, now[1].estimados, now[1].finales) == (dt.date(2023, 12, 24), 6, 0.6, 10.0, 10)
    assert now[3].conocidos == 10 and now[3].estimados == 10.0
    assert {k: r.estimados for k, r in now.items()} == {k: r.estimados for k, r in then.items()}
