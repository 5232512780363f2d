"""The best few of very many scored ids, for many rankings at once.

A ranking is known by its number, its *slot*. Higher scores come first and then smaller ids, and an
id that comes again with the same score counts once. Tasks keep only their own leaders, which
include all the overall ones that they saw.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, dense_rank, desc, lit, pmod, xxhash64

from tagloom.llm import arrays

LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
CANDIDATES_SCHEMA = "slot long, score long, id long"

_TASKS_PER_GROUP = 1000


class TopKBuffer:
    """One task's best ``count`` per slot. A score below its slot's entry in ``floors`` is out."""

    def __init__(self, floors: np.ndarray, count: int):
        self.floors = np.array(floors, np.int64)
        self._last_ids = np.full(len(floors), HIGHEST)
        self._count = count
        self._kept = [np.empty((3, 0), np.int64)]
        self._n_unsorted = 0

    def offer(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Enter scored ids. The floors rise whenever as many have come in as there are places."""
        floors = self.floors[slots]
        is_in = (scores > floors) | (scores == floors) & (ids <= self._last_ids[slots])
        if n_in := np.count_nonzero(is_in):
            self._kept.append(np.stack((slots, scores, ids))[:, is_in])
            self._n_unsorted += n_in
        if self._n_unsorted > self._count * len(self.floors):
            self.best()

    def best(self) -> np.ndarray:
        """The slots, scores and ids of the leaders so far."""
        slots, scores, ids = entries = np.hstack(self._kept)
        entries = entries[:, np.lexsort((ids, ~scores, slots))]
        entries = entries[:, arrays.run_offsets(*entries)[:-1]]
        places = arrays.positions_in_runs(np.diff(arrays.run_offsets(entries[0])))
        full, scores, ids = entries[:, places == self._count - 1]
        self.floors[full], self._last_ids[full] = scores, ids
        self._kept, self._n_unsorted = [entries[:, places < self._count]], 0
        return self._kept[0]


def merge_top_k(contenders: DataFrame, count: int, n_tasks: int) -> DataFrame:
    """The best ``count`` per slot among the ``CONTENDERS`` of ``n_tasks`` tasks, with ``rank``.

    The contenders of very many tasks first meet in salted groups, so that no task sorts them all.
    """

    def best_in(rows: DataFrame, *group: Column | str) -> DataFrame:
        in_order = Window.partitionBy(*group).orderBy(desc("score"), "id")
        return rows.withColumn("rank", dense_rank().over(in_order)).filter(
            col("rank") <= count
        )

    if (n_salts := math.ceil(n_tasks / _TASKS_PER_GROUP)) > 1:
        contenders = best_in(contenders, "slot", pmod(xxhash64("id"), lit(n_salts)))
    return best_in(contenders, "slot").distinct()
