"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

import logging
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, lit, log1p, stddev_pop

from tillbook.functions.columns import single_row_df
from tillbook.operators.rfm import MEASURES
from tillbook.sources.tables import write_table

MODEL_TABLE = "cluster_model"
MAX_PASSES = 100

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Clusters:
    """Scaling parameters for the log1p-transformed measures, and centres ordered by cluster ID."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def point(self) -> list[Column]:
        """Return the standardised feature columns. Zero-variance features map to 0."""
        return [
            expr(f"(log1p({name}) - {mean!r}D) / {stddev!r}D" if stddev else "0D")
            for name, mean, stddev in zip(MEASURES, self.means, self.deviations)
        ]

    def label(self, customers: DataFrame) -> DataFrame:
        """Add ``cluster``, the 1-based index of the nearest centre."""
        squared_distances = [
            " + ".join(
                f"pow(_point[{axis}] - {value!r}D, 2)"
                for axis, value in enumerate(centre)
            )
            for centre in self.centres
        ]
        return (
            customers.withColumn("_point", array(*self.point()))
            .withColumn(
                "_far", array(*map(expr, squared_distances)).cast("array<double>")
            )
            .withColumn("cluster", expr("int(array_position(_far, array_min(_far)))"))
            .drop("_point", "_far")
        )

    def save(self, spark: SparkSession, output_dir: str) -> None:
        """Save the model as a single-row table for labelling new customers."""
        model_df = single_row_df(
            spark,
            means=lit(self.means).cast("array<double>"),
            deviations=lit(self.deviations).cast("array<double>"),
            centres=lit(self.centres).cast("array<array<double>>"),
        )
        write_table(model_df, output_dir, MODEL_TABLE)

    @classmethod
    def load(cls, spark: SparkSession, output_dir: str) -> "Clusters":
        """Load a saved model."""
        return cls(**spark.read.parquet(f"{output_dir}/{MODEL_TABLE}").first().asDict())


def fit_clusters(customers: DataFrame, k: int = 5, seed: int = 42) -> Clusters:
    """Fit up to ``k`` clusters, numbered by ascending mean spend.

    ``customers`` must be materialized and contain only customers with a known purchase date.
    """
    log_features = [log1p(name) for name in MEASURES]
    count, means, stddevs = customers.agg(
        F.count("*"),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    ).first()
    scaler = Clusters(means, stddevs, centres=[])
    if not count:
        return scaler

    features_df = customers.select(
        array_to_vector(array(*scaler.point())).alias("features")
    )
    model = KMeans(k=k, seed=seed, maxIter=MAX_PASSES, tol=0.005).fit(features_df)
    if model.summary.numIter >= MAX_PASSES:
        log.warning("the clusters have not converged in %d passes", MAX_PASSES)
    centres = [centre.tolist() for centre in model.clusterCenters()]
    spend_by_cluster = (
        Clusters(means, stddevs, centres)
        .label(customers)
        .groupBy("cluster")
        .agg(avg(col("monetary").cast("double")).alias("spend"))
    )
    ranked = sorted(spend_by_cluster.select("spend", "cluster").collect())
    return Clusters(means, stddevs, [centres[cluster - 1] for _, cluster in ranked])
