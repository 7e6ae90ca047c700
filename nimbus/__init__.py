"""nimbus: weather analytics on Spark.

Ingests and validates current-weather observations from a topic, fits and
applies a categorical Naive Bayes classifier with distributed aggregations,
scores observations and hourly forecasts in batch or with Structured
Streaming, archives and publishes the results, and builds per-location
weather reports (current conditions plus hourly and daily forecasts, in local
time and metric or imperial units).

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so the same code serves batch tables and streams wherever Spark
allows it.
"""

__version__ = "0.1.0"
