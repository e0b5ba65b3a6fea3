"""Saving and loading fitted pipelines (encoding + classifier as one folder).

A model location holds versions: each save writes a new version folder and
then a commit marker, and loading takes the newest committed version.  A
save that is interrupted leaves no marker and is never loaded; an earlier
model is superseded only when the caller asks for it, and nothing is
deleted.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from lienspark.sources import storage

COMMIT_MARKER = "_COMMITTED"
SETTINGS_FILE = "settings.json"


def _spark() -> SparkSession:
    spark = SparkSession.getActiveSession()
    if spark is None:
        raise RuntimeError("no active Spark session")
    return spark


def current_model_path(location: str) -> str | None:
    spark = _spark()
    versions = [f"{location.rstrip('/')}/{n}" for n in storage.list_names(spark, location)
                if n.startswith(storage.VERSION_PREFIX)]
    committed = [v for v in versions if storage.exists(spark, f"{v}/{COMMIT_MARKER}")]
    return committed[-1] if committed else None


def save_model(model, location: str, overwrite: bool = False, settings: dict | None = None) -> str:
    """Save a fitted model at ``location``; a model already there is superseded only with ``overwrite=True``.

    ``settings`` are kept with the model, such as the cut-off of its verdicts.
    """
    spark = _spark()
    if current_model_path(location) is not None and not overwrite:
        raise FileExistsError(f"a model is already saved at {location}")
    path = storage.new_version_path(location)
    model.write().save(path)
    storage.write_text(spark, f"{path}/{SETTINGS_FILE}", json.dumps(settings or {}))
    storage.write_text(spark, f"{path}/{COMMIT_MARKER}", "")
    return location


def load_model(location: str) -> PipelineModel:
    """Load the newest committed pipeline saved at ``location``."""
    path = current_model_path(location)
    if path is None:
        raise FileNotFoundError(f"no committed model at {location}")
    return PipelineModel.load(path)


def load_settings(location: str) -> dict:
    """What was saved as settings with the model that :func:`load_model` loads."""
    return json.loads(_spark().read.text(f"{current_model_path(location)}/{SETTINGS_FILE}", wholetext=True).first()[0])


def put_live(location: str, registry: str) -> None:
    """Make the model saved at ``location`` the live one of ``registry``, in one step: a small file that names it.

    Models that were live before stay, so putting an earlier one live again takes the change back.
    """
    storage.write_text(_spark(), f"{registry.rstrip('/')}/live-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}", location)


def live_models(registry: str) -> list[str]:
    """Locations of the models that were put live, in order; the last one is live."""
    spark = _spark()
    return [spark.read.text(f"{registry.rstrip('/')}/{name}", wholetext=True).first()[0]
            for name in storage.list_names(spark, registry) if name.startswith("live-")]
