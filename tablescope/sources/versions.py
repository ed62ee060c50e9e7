"""Small, atomically updated JSON documents: table manifests, fitted models and search checkpoints."""

import json

from pyspark.sql import SparkSession

from tablescope.runtime.storage import exists, list_directory, read_text, write_text


class VersionStore:
    """A directory of versioned documents, where the highest version is current. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        stems = (name.removesuffix(".json") for name in list_directory(spark, folder))
        self._number = max((int(stem) for stem in stems if stem.isdigit()), default=0)

    def current(self) -> dict | None:
        """Return the latest document, or None if none has been published."""
        latest_version = self.count()
        return (
            json.loads(read_text(self._spark, self._path(latest_version)))
            if latest_version
            else None
        )

    def require(self) -> dict:
        """Return the latest document, raising `FileNotFoundError` if there is none."""
        document = self.current()
        if document is None:
            raise FileNotFoundError(f"Nothing has been saved in {self._folder}")
        return document

    def publish(self, document: dict) -> None:
        """Commit `document` as the next version."""
        write_text(self._spark, self._path(self.count() + 1), json.dumps(document))

    def count(self) -> int:
        """Return the number of published versions."""
        while exists(self._spark, self._path(self._number + 1)):
            self._number += 1
        return self._number

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"
