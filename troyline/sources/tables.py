"""Input table schemas and readers. NaN and infinite values are converted to null on read."""

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from troyline.domain import BAR_COLUMNS, FEATURES, LABEL
from troyline.functions.parsing import finite_or_null


def double_columns_ddl(*names: str) -> str:
    """Return a DDL schema string that declares each of ``names`` as a double column."""
    return ", ".join(f"{name} double" for name in names)


_PARAM_GRID_SCHEMA = (
    "max_depth array<int>, learning_rate array<double>, n_estimators array<int>, "
    "min_child_weight array<int>, subsample array<double>, colsample_bytree array<double>, "
    "colsample_bylevel array<double>, reg_alpha array<double>, reg_lambda array<double>, gamma array<double>"
)

SCHEMAS = {
    "series_manifest": (
        "series_id bigint, series_name string, provider string, symbol string, kind string, "
        "lookback_rows int, drop_leading_nulls boolean"
    ),
    "payloads": (
        "payload_id bigint, series_id bigint, batch_id bigint, fetched_at timestamp_ntz, "
        "body string, fetch_error string"
    ),
    "observations": (
        "obs_id bigint, series_id bigint, batch_id bigint, fetched_at timestamp_ntz, "
        "obs_date date, obs_value double"
    ),
    "staged_bars": f"series_id bigint, line_no bigint, obs_date date, {double_columns_ddl(*BAR_COLUMNS)}",
    "staged_values": "series_id bigint, line_no bigint, obs_date date, obs_value double",
    "staged_files": "file_id bigint, file_path string, csv_text string",
    "panel_members": "panel_id bigint, slot string, series_id bigint",
    "dataset_rows": f"dataset_id bigint, line_no bigint, obs_date date, {double_columns_ddl(*FEATURES, LABEL)}",
    "search_grids": f"dataset_id bigint, {_PARAM_GRID_SCHEMA}",
    "panel_grids": f"panel_id bigint, {_PARAM_GRID_SCHEMA}",
    "fold_predictions": (
        "search_id bigint, candidate_no bigint, fold bigint, obs_date date, actual double, predicted double"
    ),
    "run_predictions": (
        "run_id bigint, line_no bigint, obs_date date, is_test boolean, "
        "actual double, predicted double, ema_30 double"
    ),
}

# Process a backlog in micro-batches of this size to limit the work lost on interruption.
BYTES_PER_BATCH = 64 * 2**30


def empty(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with ``schema`` that the optimizer recognizes as an empty relation."""
    columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(0).select(*columns).limit(0)


def nullify_non_finite(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in all double columns."""
    return rows.withColumns(
        {
            name: finite_or_null(F.col(name))
            for name, dtype in rows.dtypes
            if dtype == "double"
        }
    )


@dataclass(frozen=True)
class Tables:
    """Reader for input tables stored as ``<folder>/<name>.parquet``, each a single file or a folder of files."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the table ``name``."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the table ``name`` with its declared schema."""
        return nullify_non_finite(
            self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        )

    def read_or_empty(self, name: str) -> DataFrame:
        """Read the table ``name``, treating a missing path as empty (a first run). All other errors are raised."""
        try:
            return self.read(name)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return empty(self.spark, SCHEMAS[name])

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table ``name`` as a stream of existing and newly arriving files."""
        rate_limit = (
            {"maxFilesPerTrigger": files_per_batch}
            if files_per_batch
            else {"maxBytesPerTrigger": BYTES_PER_BATCH}
        )
        # The file stream source only accepts a single file if its path is a glob pattern.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return nullify_non_finite(
            self.spark.readStream.schema(SCHEMAS[name])
            .options(**rate_limit)
            .parquet(pattern)
        )
