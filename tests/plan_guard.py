"""Detect scalability anti-patterns in a query's physical plans, including those executed eagerly before it returns."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from snaplens.sources import csv_files
from tests.comparing import physical_plan

_PLAN_ANTIPATTERNS = {
    "cross join": r"CartesianProduct|BroadcastNestedLoopJoin",
    "row-wise Python": r"BatchEvalPython",
    "window in one task": r"Window .*\n.*Sort .*\n.*Exchange SinglePartition",
}
_ACTIONS = ("checkpoint", "collect", "count", "isEmpty", "toArrow")

_detected_violations: ContextVar[dict[str, str] | None] = ContextVar(
    "faults", default=None
)


def _with_plan_check(action: Callable) -> Callable:
    def wrapper(df: DataFrame, *args: object, **kwargs: object) -> object:
        if (violations := _detected_violations.get()) is not None:
            plan = physical_plan(df)
            violations.update(
                {
                    name: plan
                    for name, pattern in _PLAN_ANTIPATTERNS.items()
                    if re.search(pattern, plan)
                }
            )
        return action(df, *args, **kwargs)

    return wrapper


@contextmanager
def inspected_actions() -> Iterator[None]:
    """Patch writes, checkpoints and other actions to report plan violations to the enclosing `plan_faults` block."""
    with pytest.MonkeyPatch.context() as patch:
        for name in _ACTIONS:
            patch.setattr(DataFrame, name, _with_plan_check(getattr(DataFrame, name)))
        patch.setattr(
            DataFrame, "write", property(_with_plan_check(DataFrame.write.fget))
        )
        yield


@contextmanager
def plan_faults() -> Iterator[dict[str, str]]:
    """Map each anti-pattern in this thread's actions to an offending plan. Streaming micro-batches are not checked."""
    token = _detected_violations.set(violations := {})
    try:
        yield violations
    finally:
        _detected_violations.reset(token)


@contextmanager
def no_file_by_file_steps() -> Iterator[None]:
    """Fail the test if the driver commits or lists CSV files one at a time."""
    with pytest.MonkeyPatch.context() as patch:
        for name in ("_write_by_width", "stored_tables", "read_tables"):
            patch.setattr(
                csv_files,
                name,
                lambda *_: pytest.fail("The application handles the files one by one"),
            )
        yield
