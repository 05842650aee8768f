"""Standard runs: every job and analysis with its default parameters over a
folder holding the tables as ``<name>.parquet``.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.  Runs that
store results write into a new folder below the shared ``spark.checkpoint.dir``
and return what they read back, so the stored form is what is checked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feedpulse.operators import alerts as alert_ops
from feedpulse.operators import audience as aud
from feedpulse.operators import communities as community_split
from feedpulse.operators import causes, engagement, etl, experiment_monitor
from feedpulse.operators import experiments as exp_ops
from feedpulse.operators import history, lifetimes, reports, summaries
from feedpulse.plans import jobs
from feedpulse.session import fresh_subdir
from feedpulse.sources import scans
from feedpulse.sources.event_store import read_events, take_files
from feedpulse.sources.sinks import overwrite_partitions, read_slices
from feedpulse.streaming import alerts as stream_alert_ops
from feedpulse.streaming import bins as stream_bins
from feedpulse.streaming import reports as stream_reports
from feedpulse.streaming import silence
from feedpulse.streaming import slices as stream_slices

UTC = dt.timezone.utc
# Default parameters: the run after the last full day of the logs.
RUN_DATE = dt.date(2024, 6, 9)
RUN_TS = dt.datetime(2024, 6, 9, 0, 0, tzinfo=UTC)
INTRADAY_TS = dt.datetime(2024, 6, 8, 18, 0, tzinfo=UTC)
REPLAY_FIRST = dt.datetime(2024, 6, 8, 1, 15, tzinfo=UTC)
REPLAY_LAST = dt.datetime(2024, 6, 9, 0, 0, tzinfo=UTC)
WINDOW = (dt.date(2024, 3, 1), dt.date(2024, 6, 8))
LEAVE_DATE = dt.date(2024, 5, 26)
DROP_DAY = dt.date(2024, 5, 11)
AB_EXPERIMENT = 202404170002
AA_EXPERIMENT = 202404100001


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans.scan_feed(spark, table_path(data_dir, "feed_actions"))


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans.scan_messages(spark, table_path(data_dir, "message_actions"))


def _logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return _feed(spark, data_dir), _messages(spark, data_dir)


def _feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans.stream_feed(spark, scans.table_files(table_path(data_dir, "feed_actions")), "*")


def _message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans.stream_messages(spark, scans.table_files(table_path(data_dir, "message_actions")), "*")


def _experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans.scan_experiments(spark, table_path(data_dir, "experiments"))


# Scans ----------------------------------------------------------------------


def scan_feed_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feed(spark, data_dir)


def scan_message_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _messages(spark, data_dir)


def all_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return aud.all_events(*_logs(spark, data_dir))


def event_log_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both logs stored by UTC date and read back; the second intake finds nothing new."""
    store = fresh_subdir(spark, "events")
    for _ in range(2):
        take_files(_feed_stream(spark, data_dir), store, "feed")
        take_files(_message_stream(spark, data_dir), store, "messenger")
    return read_events(spark, store, "feed").unionByName(read_events(spark, store, "messenger"))


# Daily ETL --------------------------------------------------------------------


def daily_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    feed, messages = _logs(spark, data_dir)
    return jobs.daily_slices_job(feed, messages, RUN_DATE, fresh_subdir(spark, "slices"))


def feed_user_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.feed_user_daily(_feed(spark, data_dir), RUN_DATE)


def messages_sent_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.messages_sent_daily(_messages(spark, data_dir), RUN_DATE)


def messages_received_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.messages_received_daily(_messages(spark, data_dir), RUN_DATE)


def message_user_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.message_user_daily(_messages(spark, data_dir), RUN_DATE)


def user_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.user_daily(*_logs(spark, data_dir), RUN_DATE)


def gender_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.dimension_slice(*_logs(spark, data_dir), RUN_DATE, "gender")


def age_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.dimension_slice(*_logs(spark, data_dir), RUN_DATE, "age")


def os_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.dimension_slice(*_logs(spark, data_dir), RUN_DATE, "os")


def received_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = scans.scan_profiles(spark, table_path(data_dir, "user_profiles"))
    return etl.received_by_profile(_messages(spark, data_dir), profiles, RUN_DATE)


def slice_by_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.slice_by_dims(*_logs(spark, data_dir))


def slices_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    feed, messages = _logs(spark, data_dir)
    runs = [dt.date(2024, 6, 8), dt.date(2024, 6, 9), dt.date(2024, 6, 9)]
    return jobs.slices_rerun(feed, messages, runs, fresh_subdir(spark, "slices"))


def slices_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    feed, messages = _logs(spark, data_dir)
    table = fresh_subdir(spark, "slices")
    return jobs.backfill_slices(feed, messages, WINDOW[0], WINDOW[1], table, table + "_progress")


def stream_daily_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = _feed_stream(spark, data_dir)
    messages = _message_stream(spark, data_dir)
    base = fresh_subdir(spark, "stream-slices")
    q = stream_slices.start_slice_stream(feed, messages, f"{base}/table", f"{base}/checkpoint")
    q.awaitTermination()
    return read_slices(spark, f"{base}/table")


def activity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's active dates per service, read back after adding date by date."""
    store = fresh_subdir(spark, "history")
    feed, messages = _logs(spark, data_dir)
    for n in range((WINDOW[1] - WINDOW[0]).days + 1):
        history.add_date(feed, messages, WINDOW[0] + dt.timedelta(days=n), store)
    return history.active_dates(spark, store, *WINDOW)


# Reports ------------------------------------------------------------------------


def stream_feed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    base = fresh_subdir(spark, "stream-report")
    feed = _feed_stream(spark, data_dir)
    q = stream_reports.start_report_stream(feed, f"{base}/reports", f"{base}/outbox", f"{base}/charts", f"{base}/checkpoint")
    q.awaitTermination()
    return stream_reports.read_reports(spark, f"{base}/reports")


def feed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    base = fresh_subdir(spark, "feed-report")
    return jobs.feed_report_job(_feed(spark, data_dir), RUN_DATE, f"{base}/outbox", f"{base}/charts")


def feed_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.feed_kpis(_feed(spark, data_dir), RUN_DATE)


def feed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.feed_trend(_feed(spark, data_dir), RUN_DATE)


def feed_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.feed_report_text(_feed(spark, data_dir), RUN_DATE)


def app_report(spark: SparkSession, data_dir: str) -> DataFrame:
    base = fresh_subdir(spark, "app-report")
    feed, messages = _logs(spark, data_dir)
    return jobs.app_report_job(feed, messages, RUN_DATE, f"{base}/outbox", f"{base}/charts")


def feed_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.feed_daily(_feed(spark, data_dir), RUN_DATE)


def messenger_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.messenger_daily(_messages(spark, data_dir), RUN_DATE)


def dau_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dau_by_os(*_logs(spark, data_dir), RUN_DATE)


def new_users_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.new_users(*_logs(spark, data_dir), RUN_DATE, scope="service")


def new_users_app_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.new_users(*_logs(spark, data_dir), RUN_DATE, scope="app")


def kpi_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpi_changes(*_logs(spark, data_dir), RUN_DATE)


def app_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.app_report_text(*_logs(spark, data_dir), RUN_DATE)


def app_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.app_daily(*_logs(spark, data_dir), RUN_DATE)


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.chart_series(*_logs(spark, data_dir), RUN_DATE)


def period_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.period_changes(_feed(spark, data_dir))


def outbox_write(spark: SparkSession, data_dir: str) -> DataFrame:
    feed, messages = _logs(spark, data_dir)
    return jobs.outbox_replay(feed, messages, RUN_TS, RUN_DATE, fresh_subdir(spark, "outbox"))


# Alerts ---------------------------------------------------------------------------


def anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    feed, messages = _logs(spark, data_dir)
    return jobs.alert_job(feed, messages, RUN_TS, fresh_subdir(spark, "outbox"))


def feed_metric_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_ops.metric_bins(_feed(spark, data_dir), "feed", RUN_TS)


def message_metric_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_ops.metric_bins(_messages(spark, data_dir), "messenger", RUN_TS)


def feed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_ops.feed_alerts(_feed(spark, data_dir), RUN_TS)


def message_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_ops.message_alerts(_messages(spark, data_dir), RUN_TS)


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_ops.alert_text(alert_ops.anomaly_alerts(*_logs(spark, data_dir), RUN_TS))


def alert_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_ops.alert_replay(*_logs(spark, data_dir), REPLAY_FIRST, REPLAY_LAST)


def seasonal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter hours unlike the same quarter hour of earlier weeks."""
    return alert_ops.seasonal_alerts(*_logs(spark, data_dir), *WINDOW)


def metric_time_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_ops.metric_time_bins(_feed(spark, data_dir))


def daily_iqr_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_ops.daily_iqr_alerts(_feed(spark, data_dir))


def stream_metric_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    base = fresh_subdir(spark, "stream-bins")
    sources = {
        "feed": _feed_stream(spark, data_dir),
        "messenger": _message_stream(spark, data_dir),
    }
    queries = [
        stream_bins.to_parquet(
            stream_bins.metric_bin_stream(df, service), f"{base}/{service}", f"{base}/{service}-checkpoint"
        )
        for service, df in sources.items()
    ]
    for q in queries:
        q.awaitTermination()
    return spark.read.parquet(f"{base}/feed").unionByName(spark.read.parquet(f"{base}/messenger"))


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    base = fresh_subdir(spark, "stream-alerts")
    sources = {
        "feed": _feed_stream(spark, data_dir),
        "messenger": _message_stream(spark, data_dir),
    }
    for service, df in sources.items():
        q = stream_alert_ops.start_alert_stream(
            df, service, f"{base}/{service}", f"{base}/outbox", f"{base}/{service}-checkpoint"
        )
        q.awaitTermination()
    return stream_alert_ops.read_alerts(spark, f"{base}/feed").unionByName(
        stream_alert_ops.read_alerts(spark, f"{base}/messenger")
    )


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources and platforms that fell silent for 75 minutes."""
    base = fresh_subdir(spark, "stream-silence")
    feed = _feed_stream(spark, data_dir)
    messages = _message_stream(spark, data_dir)
    q = silence.start_silence_stream(feed, messages, RUN_TS, base, f"{base}/outbox", f"{base}/checkpoint")
    q.awaitTermination()
    return silence.read_silences(spark, base)


def stream_intraday_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    base = fresh_subdir(spark, "stream-intraday")
    feed = _feed_stream(spark, data_dir)
    q = stream_bins.to_parquet(stream_bins.intraday_stream(feed), f"{base}/out", f"{base}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/out")


# Audience -------------------------------------------------------------------------


def audience_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return aud.audience_metrics(_feed(spark, data_dir))


def approx_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    return aud.approx_audience(_feed(spark, data_dir))


def key_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return aud.key_events(_feed(spark, data_dir))


def intraday_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return aud.intraday_metrics(_feed(spark, data_dir), INTRADAY_TS)


def service_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return aud.service_overlap(*_logs(spark, data_dir))


def retention_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return aud.retention_by_source(*_logs(spark, data_dir), *WINDOW)


def campaign_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    campaigns = scans.scan_campaigns(spark, table_path(data_dir, "ad_campaigns"))
    return aud.campaign_retention(*_logs(spark, data_dir), campaigns, *WINDOW)


def retention_by_campaign_os(spark: SparkSession, data_dir: str) -> DataFrame:
    campaigns = scans.scan_campaigns(spark, table_path(data_dir, "ad_campaigns"))
    return aud.retention_by_campaign_os(*_logs(spark, data_dir), campaigns, *WINDOW)


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.user_sessions(*_logs(spark, data_dir))


def messenger_reply_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.messenger_reply_rate(scans.scan_threads(spark, table_path(data_dir, "thread_messages")))


def leave_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.leave_scores(*_logs(spark, data_dir), LEAVE_DATE)


def stay_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of users who haven't left yet, by source and days since their first."""
    return lifetimes.stay_curves(*_logs(spark, data_dir), *WINDOW)


def activation_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-week behaviour that tells who is still active a month later."""
    profiles = scans.scan_profiles(spark, table_path(data_dir, "user_profiles"))
    return lifetimes.activation_signals(*_logs(spark, data_dir), profiles, *WINDOW)


def audience_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    return aud.audience_drop(_feed(spark, data_dir), DROP_DAY)


def audience_drop_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of attributes scored by how far they fell behind the rest."""
    return causes.audience_drop_causes(_feed(spark, data_dir), DROP_DAY)


def _stored_by_date(rows: DataFrame, label: str) -> DataFrame:
    path = fresh_subdir(rows.sparkSession, label)
    overwrite_partitions(rows, path, "event_date")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users that two weeks share or reach together, per segment, from daily summaries."""
    daily = summaries.audience_summaries(*_logs(spark, data_dir), *WINDOW)
    return summaries.audience_overlap(_stored_by_date(daily, "audience"))


def activity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events a day of typical and busy users per period, from daily summaries."""
    return summaries.activity_percentiles(_stored_by_date(summaries.activity_summaries(*_logs(spark, data_dir)), "activity"))


def growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    return aud.growth_accounting(*_logs(spark, data_dir), *WINDOW)


def first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return aud.first_seen(*_logs(spark, data_dir))


# Experiments ----------------------------------------------------------------------


def assign_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = scans.scan_profiles(spark, table_path(data_dir, "user_profiles"))
    return exp_ops.assign_groups(profiles)


def community_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """A split that keeps users who write to each other in one group."""
    profiles = scans.scan_profiles(spark, table_path(data_dir, "user_profiles"))
    return community_split.community_groups(_messages(spark, data_dir), profiles)


def _one(spark: SparkSession, data_dir: str, experiment_id: int) -> DataFrame:
    return exp_ops.one_experiment(_experiments(spark, data_dir), experiment_id)


def user_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    return exp_ops.user_ctr(_feed(spark, data_dir), _one(spark, data_dir, AB_EXPERIMENT))


def ab_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return exp_ops.ab_test(_feed(spark, data_dir), _one(spark, data_dir, AB_EXPERIMENT))


def linearized_ab_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return exp_ops.linearized_ab_test(_feed(spark, data_dir), _one(spark, data_dir, AB_EXPERIMENT))


def adjusted_ab_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """The linearized test of every experiment, less what earlier behaviour explains."""
    return experiment_monitor.adjusted_ab_test(_feed(spark, data_dir), _experiments(spark, data_dir))


def sequential_ab_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every experiment's CTR difference by date, valid at every look."""
    return experiment_monitor.sequential_ab_test(_feed(spark, data_dir), _experiments(spark, data_dir))


def aa_test(spark: SparkSession, data_dir: str) -> DataFrame:
    users = exp_ops.user_ctr(_feed(spark, data_dir), _one(spark, data_dir, AA_EXPERIMENT))
    return exp_ops.aa_test(users)


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return exp_ops.split_balance(_feed(spark, data_dir), _experiments(spark, data_dir))


def experiment_daily_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    return exp_ops.experiment_daily_ctr(_feed(spark, data_dir), _experiments(spark, data_dir))


def experiment_guardrails(spark: SparkSession, data_dir: str) -> DataFrame:
    return exp_ops.experiment_guardrails(*_logs(spark, data_dir), _experiments(spark, data_dir))


def experiment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.experiment_analysis_job(
        _feed(spark, data_dir), _experiments(spark, data_dir), fresh_subdir(spark, "experiments")
    )

