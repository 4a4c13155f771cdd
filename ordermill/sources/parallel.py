"""Submitting independent Spark jobs together.

Spark schedules jobs from several threads of one application side by side, so
independent writes (one per table) keep executors busy instead of waiting for
each other's last tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_together(tasks: Sequence[Callable[[], T]], max_jobs: int = 8) -> list[T]:
    """Run the tasks concurrently and return their results in the given order.

    The first failure is raised after all tasks have finished.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_jobs, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
