"""Report texts, KPI edge cases, alert texts and chart labels on built inputs."""

import datetime as dt

from pyspark.sql import types as T

from builders import feed_frame, message_frame
from feedpulse.operators import reports


def test_empty_day_gives_zero_kpis_and_na_ctr(spark):
    feed = feed_frame(spark, [("2024-06-01 10:00:00", 1, "view", 0, 30, "iOS", "ads", 1)])
    k = reports.feed_kpis(feed, "2024-06-09").collect()
    assert [(r.date, r.dau, r.views, r.likes, r.ctr) for r in k] == [(dt.date(2024, 6, 8), 0, 0, 0, None)]
    text = reports.feed_report_text(feed, "2024-06-09").collect()[0].text
    assert text == "Feed metrics for 2024-06-08\nDAU: 0\nViews: 0\nLikes: 0\nCTR: n/a"


def test_report_text_separators_and_ctr_rounding(spark):
    # Made-up day: 1,234 views and 37 likes by three users; odd actions count as neither.
    rows = [("2024-06-08 10:00:00", 1 + i % 3, "view", 0, 30, "iOS", "ads", 1) for i in range(1234)]
    rows += [("2024-06-08 11:00:00", 1, "like", 0, 30, "iOS", "ads", 1) for _ in range(37)]
    rows += [("2024-06-08 12:00:00", 9, a, None, None, None, None, None) for a in ("LIKE", "like ", None)]
    text = reports.feed_report_text(feed_frame(spark, rows), "2024-06-09").collect()[0].text
    # 100 * 37 / 1234 = 2.9983... -> 3.00
    assert text == "Feed metrics for 2024-06-08\nDAU: 4\nViews: 1,234\nLikes: 37\nCTR: 3.00%"


def test_ctr_rounds_half_to_even(spark):
    # 1 like in 8 views is 12.5%; 1 in 800 is 0.125% -> 0.12 with ties to even.
    rows = [("2024-06-08 10:00:00", 1, "view", 0, 30, "iOS", "ads", 1) for _ in range(800)]
    rows += [("2024-06-08 11:00:00", 1, "like", 0, 30, "iOS", "ads", 1)]
    assert reports.feed_kpis(feed_frame(spark, rows), "2024-06-09").collect()[0].ctr == 0.12


def test_day_labels_and_thousands_in_chart_points(spark):
    feed = feed_frame(
        spark,
        [("2024-06-07 10:00:00", u, "view", 0, 30, "iOS", "ads", 1) for u in range(1, 6)]
        + [("2024-06-08 10:00:00", 1, "like", 0, 30, "iOS", "ads", 1)],
    )
    messages = message_frame(spark, [("2024-06-08 10:00:00", 1, 2, 0, 30, "iOS", "ads")])
    pts = {
        (r.chart, r.panel, r.series, r.date): (r.label, r.value)
        for r in reports.chart_series(feed, messages, "2024-06-09").collect()
    }
    assert pts[("feed", "views", "views", dt.date(2024, 6, 7))] == (" 7 Jun", 0.005)
    assert pts[("feed", "ctr", "ctr", dt.date(2024, 6, 8))] == (" 8 Jun", None)
    assert pts[("messenger", "messages", "messages", dt.date(2024, 6, 8))] == (" 8 Jun", 1.0)
    assert ("app", "events", "all_events", dt.date(2024, 6, 7)) not in pts
