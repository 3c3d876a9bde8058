"""Submitting independent Spark jobs side by side.

Building the dimensions of a star is a set of independent jobs, each small
next to the fact. Submitted one after another, each waits for the previous
one's last task; submitted from several driver threads, Spark's scheduler
runs their stages side by side on the free executor cores. The first
failure is raised after the other jobs finish.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_side_by_side(jobs: Mapping[str, Callable[[], T]], max_parallel: int = 6) -> dict[str, T]:
    """Run each callable (which submits Spark jobs) in its own driver thread; return results by name."""
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(jobs)))) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
        errors = [f.exception() for f in futures.values() if f.exception() is not None]
        if errors:
            raise errors[0]
        return {name: f.result() for name, f in futures.items()}
