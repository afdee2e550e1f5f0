"""Model persistence. Scoring always uses the saved copy, so predictions are reproducible."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from cohortlens.sinks.exports import check_safe_to_overwrite


def save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    """Save `model` to `path`, overwriting any existing model, and load it back."""
    writer = model.write()
    check_safe_to_overwrite(writer.sparkSession, path, "metadata", "stages")
    writer.overwrite().save(path)
    return PipelineModel.load(path)


def build_fallback_model(column_sql: str) -> PipelineModel:
    """Build a model that only adds one SQL column, for use when there is no training data."""
    return PipelineModel(
        [SQLTransformer(statement=f"SELECT *, {column_sql} FROM __THIS__")]
    )
