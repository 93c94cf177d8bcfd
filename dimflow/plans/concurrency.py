"""Run independent pipeline branches as concurrent Spark jobs.

Spark schedules jobs submitted from several driver threads side by side, so
independent branches (the broker and the property dimension of a batch) share
the cluster instead of waiting for each other. Errors propagate to the caller.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor


def run_concurrently(branches: Sequence[Callable[[], object]]) -> list:
    """Call every branch, each in its own thread, and return their results in order."""
    if len(branches) <= 1:
        return [b() for b in branches]
    with ThreadPoolExecutor(max_workers=len(branches)) as pool:
        futures = [pool.submit(b) for b in branches]
        return [f.result() for f in futures]
