"""Routing of alert codes to topics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def code_number(code: Column) -> Column:
    """The code read as a whole number, or null when it is not one."""
    return code.try_cast("int")


def route_topic(code: Column, routes: Mapping[int, str]) -> Column:
    """The topic for a code, or null when the code routes nowhere.

    Codes are text; they are compared as numbers so that " 101" and "101" agree,
    while a non-numeric code such as "A1" routes nowhere instead of failing.
    """
    number = code_number(code)
    topic = F.lit(None).cast("string")
    for value, name in sorted(routes.items(), reverse=True):
        topic = F.when(number == F.lit(int(value)), F.lit(name)).otherwise(topic)
    return topic
