"""Persist trained models so that later jobs can score without retraining."""

from pyspark.ml.util import MLWritable
from pyspark.sql import SparkSession

from axlehouse.storage import Folders


class ModelStore:
    """Versioned storage for one Spark ML model. Versions are immutable and never deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self._folders = Folders(spark, path)

    def save(self, model: MLWritable) -> None:
        """Save ``model`` as the next version."""
        version_path = f"{self._folders.root}/version-{len(self._versions()):06d}"
        with self._folders.publish(version_path) as staging_path:
            model.save(f"{staging_path}/model")

    def latest(self) -> str:
        """Return the latest version's path, to pass to the model class's ``load``."""
        versions = self._versions()
        if not versions:
            raise FileNotFoundError(f"no model has been saved in {self._folders.root}")
        return f"{versions[-1]}/model"

    def _versions(self) -> list[str]:
        return self._folders.glob(f"{self._folders.root}/version-*")
