"""Submit independent stages as concurrent Spark jobs from one application.

A stage made of many small jobs leaves most cores idle; independent stages (different
sources or output tables) can run side by side from separate threads, which Spark's
scheduler supports. The first failure is raised after all submitted work ends.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor


def run_concurrently(tasks: dict[str, Callable[[], object]],
                     max_workers: int | None = None) -> dict[str, object]:
    """Run each task in its own thread and return their results by name."""
    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=max_workers or len(tasks)) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
