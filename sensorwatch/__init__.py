"""Sensor threshold alerts on Spark.

Readings arrive as JSON records on a topic. The library decodes them, averages
temperature and humidity over sliding event-time windows, judges every window
against a table of threshold rules and routes each alert to a topic by its code.
Every step is a DataFrame function of Spark built-ins, so one definition serves a
checkpointed Structured Streaming job and a batch backfill alike.
"""

__version__ = "0.1.0"
