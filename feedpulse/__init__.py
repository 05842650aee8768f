"""feedpulse: product analytics for a news feed with a messenger, as Spark jobs.

The package turns two raw event logs (feed views and likes, messages sent) into
daily ETL slices, KPI reports, audience and retention analyses, experiment
statistics and interquartile-range anomaly alerts, in batch and in Structured
Streaming.  Every operator is a lazy DataFrame -> DataFrame function; only the
sinks in ``feedpulse.sources.sinks`` and the runners in ``feedpulse.plans`` and
``feedpulse.streaming`` trigger Spark actions.
"""

__version__ = "0.1.0"
