"""Collect aggregate metrics while a DataFrame is written, without an extra pass over the data."""

from collections.abc import Callable, Sequence
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, Observation

Result = TypeVar("Result")


def run_with_observation(
    df: DataFrame, aggregates: Sequence[Column], write_fn: Callable[[DataFrame], Result]
) -> tuple[Result, dict[str, Any]]:
    """Run ``write_fn`` on ``df`` and return its result with the named aggregates over all rows.

    ``write_fn`` must not shuffle: Spark counts a retried task exactly once only in a job's final
    stage.
    """
    observation = Observation()
    return write_fn(df.observe(observation, *aggregates)), observation.get
