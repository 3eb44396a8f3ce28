"""Job discovery."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from terrace.plans import (
    all_sources,
    bronze,
    end_to_end,
    exploration,
    exports,
    feeds,
    gold,
    landing,
    modelling,
    silver,
    streams,
    upserts,
)

_ETL_MODULES = (
    end_to_end,
    all_sources,
    landing,
    bronze,
    upserts,
    silver,
    gold,
    exports,
    streams,
)
_ANALYSIS_MODULES = (feeds, exploration, modelling)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public job-module functions requiring only ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in (*_ETL_MODULES, *_ANALYSIS_MODULES)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _get_required_parameters(function) == ["spark", "data_dir"]
    }


def _get_required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters
    return [
        name
        for name, parameter in parameters.items()
        if parameter.default is parameter.empty
    ]
