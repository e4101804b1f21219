"""Save and load trained models, so that a model can be fitted once and applied to many batches.

A model directory holds numbered versions. Each save adds a version without affecting concurrent readers.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lockstep.sources.versions import Version


def save_model(
    spark: SparkSession,
    path: str,
    model_type: str,
    parameters: Mapping,
    **tables: DataFrame,
) -> None:
    """Publish a model's JSON ``parameters`` and ``tables`` as one version. Raise if ``path`` is used for other data."""
    version = Version.latest(spark, path)
    if version.number and version.facts.get("model") != model_type:
        raise FileExistsError(f"{path} holds something other than a {model_type} model")
    version.note(model=model_type, parameters=dict(parameters)).replace(
        **tables
    ).publish()


def load_model(spark: SparkSession, path: str, model_type: str) -> Version:
    """Return the latest saved version of the model, with its parameters in ``facts["parameters"]``."""
    version = Version.latest(spark, path)
    if version.facts.get("model") != model_type:
        raise FileNotFoundError(f"{path} holds no {model_type} model")
    return version
