"""Recovery testing: inject failures between a load's write steps, then restart it."""

import logging
from collections import deque
from collections.abc import Sequence

from pyspark.sql import SparkSession

from orderhouse.plans.recurring import load_deliveries, load_delivery
from orderhouse.plans.warehouse import Warehouse
from orderhouse.runtime import run_concurrently
from orderhouse.sources.snapshot import STORED_TABLES

logger = logging.getLogger(__name__)

STEPS = ("staging", "dimensions", "facts")


class _SimulatedFailure(Exception):
    """Raised to simulate a mid-load failure, such as losing the cluster."""


def load_with_injected_failures(
    spark: SparkSession,
    root: str,
    paths: Sequence[str],
    fail_after: Sequence[str] = STEPS,
) -> list[str]:
    """Load deliveries into the warehouse at ``root``, failing once after each given step.

    Each restart reopens the warehouse, so it sees only persisted state. The final state matches
    that of an uninterrupted load. Returns the steps after which a failure was injected.
    """
    pending_failures = deque(fail_after)
    injected_failures = []

    def fail_if_scheduled(step: str) -> None:
        if pending_failures and pending_failures[0] == step:
            injected_failures.append(pending_failures.popleft())
            raise _SimulatedFailure

    pending_paths = deque(paths)
    while pending_paths and pending_failures:
        try:
            load_delivery(
                Warehouse(spark, root), pending_paths[0], after_step=fail_if_scheduled
            )
        except _SimulatedFailure:
            logger.info(
                "Stopped loading %s after the %s",
                pending_paths[0],
                injected_failures[-1],
            )
            _check_tables_readable(Warehouse(spark, root))
        else:
            pending_paths.popleft()
    load_deliveries(Warehouse(spark, root), list(pending_paths))
    return injected_failures


def _check_tables_readable(warehouse: Warehouse) -> None:
    """Raise if an injected failure left any table unreadable."""
    run_concurrently(
        warehouse.spark, *(warehouse.table(spec).read().first for spec in STORED_TABLES)
    )
