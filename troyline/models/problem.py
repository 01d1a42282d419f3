"""Regression problem definition for a table containing multiple datasets."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troyline.domain import FEATURES, FOLDS, HOLDOUT_ROWS, LABEL, LABEL_EMA
from troyline.operators.scaling import standardize
from troyline.operators.splits import assign_folds, split_holdout


@dataclass(frozen=True)
class RegressionProblem:
    """Predict ``label`` from ``features`` for each ``key``, using ``fallback`` outside the training range.

    Per-dataset trees use every training value as a split candidate, unless ``max_bin`` limits them to that many
    quantiles per feature. The pooled model always splits at quantiles, 256 by default.
    """

    key: str
    features: tuple[str, ...] = FEATURES
    label: str = LABEL
    fallback: str = LABEL_EMA
    holdout_rows: int = HOLDOUT_ROWS
    folds: int = FOLDS
    max_bin: int | None = None

    @property
    def validation_folds(self) -> range:
        """The IDs of the cross-validation folds within the training set."""
        return range(1, self.holdout_fold)

    @property
    def holdout_fold(self) -> int:
        """The ID of the fold that trains on the full training set."""
        return self.folds + 1

    def labelled(self, rows: DataFrame) -> DataFrame:
        """Drop rows with a null label. Expects one row per key and date."""
        return rows.filter(F.col(self.label).isNotNull())

    def split(self, rows: DataFrame) -> DataFrame:
        """Split the labelled rows into training and holdout sets."""
        return split_holdout(self.labelled(rows), self.key, self.holdout_rows)

    def folded(self, rows: DataFrame) -> DataFrame:
        """Split the rows and assign each a ``fold``, dropping datasets too short to train on."""
        return assign_folds(self.split(rows), self.folds)

    def examples(
        self, rows: DataFrame, moments_df: DataFrame | None = None
    ) -> DataFrame:
        """Add the model inputs: ``label`` and a ``features`` array, which is standardized if ``moments_df`` is given."""
        if moments_df is None:
            return rows.withColumns(
                {"features": F.array(*self.features), "label": F.col(self.label)}
            )
        scaled_cols = [f"_scaled_{name}" for name in self.features]
        return (
            standardize(rows, moments_df, self.key, self.features, prefix="_scaled_")
            .withColumns(
                {"features": F.array(*scaled_cols), "label": F.col(self.label)}
            )
            .drop(*scaled_cols)
        )


PER_DATASET = RegressionProblem("dataset_id")
PER_PANEL = RegressionProblem("panel_id")
