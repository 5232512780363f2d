"""Scoped broadcast variables, destroyed once the results that depend on them are materialized."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import Broadcast
from pyspark.sql import SparkSession

from tagloom.runtime.session import ship_package

_scoped_broadcasts: ContextVar[list[Broadcast] | None] = ContextVar(
    "broadcasts", default=None
)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast ``value``, scoped to the enclosing :func:`short_lived_broadcasts` block, if any."""
    ship_package(spark)
    broadcast = spark.sparkContext.broadcast(value)
    if (broadcasts := _scoped_broadcasts.get()) is not None:
        broadcasts.append(broadcast)
    return broadcast


@contextmanager
def short_lived_broadcasts() -> Iterator[None]:
    """On exit, destroy the broadcasts that :func:`share` created inside the block.

    Materialize any results that depend on them before leaving the block.
    """
    broadcasts: list[Broadcast] = []
    token = _scoped_broadcasts.set(broadcasts)
    try:
        yield
    finally:
        _scoped_broadcasts.reset(token)
        for broadcast in broadcasts:
            broadcast.destroy()
