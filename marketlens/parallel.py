"""Submit independent Spark jobs from several driver threads.

Spark schedules jobs from different threads side by side, so independent writes
(one per staging table or report) share the cluster instead of queueing behind
each other's fixed start-up costs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_concurrently(tasks: Sequence[Callable[[], T]], max_workers: int = 8) -> list[T]:
    """Run the tasks, at most ``max_workers`` at a time; results keep the tasks' order."""
    if len(tasks) <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]
