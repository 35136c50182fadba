"""Registry of built-in queries, with helpers for inspecting and parsing their parameters."""

import inspect
from collections.abc import Callable, Iterable
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from quotemill.queries import (
    history,
    ingest,
    markets,
    marts,
    models,
    staging,
    streams,
    tickers,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (ingest, staging, history, marts, tickers, markets, models, streams)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def default_parameters(query: str) -> dict[str, Any]:
    """Return a query's optional parameters, such as its run date, with their default values."""
    parameters = inspect.signature(QUERIES[query]).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _parse_as_type_of(default: Any, raw_value: str) -> Any:
    match default:
        case tuple():
            return tuple(
                _parse_as_type_of(default[0] if default else "", part)
                for part in raw_value.split(",")
            )
        case date() | datetime():
            return default.fromisoformat(raw_value)
        case int():
            return int(raw_value)
        case _:
            return raw_value


def parse_parameters(query: str, assignments: Iterable[str]) -> dict[str, Any]:
    """Parse assignments like ``run_date=2026-01-05`` into typed values. List values are comma-separated."""
    defaults = default_parameters(query)
    parsed = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in defaults:
            raise ValueError(
                f"{query} has no parameter {name}; it takes {', '.join(defaults) or 'none'}."
            )
        parsed[name] = _parse_as_type_of(defaults[name], raw_value)
    return parsed
