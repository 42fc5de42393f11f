"""Expressions on text columns that several operators use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parts_between(text: Column, breaks: str) -> Column:
    """How many parts the characters of the class ``breaks`` leave of a text.

    Splitting is several times faster than counting matches. It gives an empty part where a text begins or ends with a
    break, and for an empty text.
    """
    at_begin = text.rlike(rf"^(?:{breaks}|\z)").cast("int")
    at_end = F.substring(text, -1, 1).rlike(breaks).cast("int")
    return F.size(F.split(text, f"{breaks}+")) - at_begin - at_end
