"""Results of evaluating a model on a holdout period."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillbook.functions.columns import single_row_df
from tillbook.sources.tables import write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Backtest:
    """Predictions, actuals and evaluation metrics for the holdout period."""

    rows: DataFrame
    quality: dict[str, float | None]

    def report(self, output_dir: str, name: str) -> "Backtest":
        """Log the metrics and write them to the single-row table ``<name>_quality``."""
        log.info("%s quality: %s", name, self.quality)
        metrics = {
            key: lit(value).cast("double") for key, value in self.quality.items()
        }
        write_table(
            single_row_df(self.rows.sparkSession, **metrics),
            output_dir,
            f"{name}_quality",
        )
        return self
