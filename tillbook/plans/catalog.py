"""Report discovery for the CLI and tests."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillbook.plans import (
    customers,
    estimates,
    exports,
    landing,
    lines,
    live,
    markets,
    products,
    quality,
    retention,
    sales,
    segments,
    warehouse,
)

MODULES = (
    exports,
    landing,
    warehouse,
    lines,
    quality,
    customers,
    segments,
    sales,
    markets,
    products,
    retention,
    live,
    estimates,
)


@dataclass(frozen=True)
class Report:
    """A report function taking ``(spark, data_dir)`` and its optional reference SQL query."""

    run: Callable[..., DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        """The report's docstring, collapsed to a single line."""
        return " ".join(self.run.__doc__.split())

    @property
    def writes_files(self) -> bool:
        """Whether the report accepts an ``output_dir`` for its output files."""
        return "output_dir" in inspect.signature(self.run).parameters


def discover_reports() -> dict[str, Report]:
    """Return a ``Report`` for each public function in the report modules, keyed by name."""
    return {
        name: Report(function, getattr(module, f"{name.upper()}_SQL", None))
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
