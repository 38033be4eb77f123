"""A persistent cache of artifacts derived from the sources, built once and shared between jobs.

Artifacts are stored in the directory set by the session config ``zonewise.index.dir``, which defaults to ``indexes``
under the checkpoint directory. They can be deleted while no job is running and are rebuilt on demand.
"""

from __future__ import annotations

import hashlib
import json
import logging
import time
from collections.abc import Callable, Mapping
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

from zonewise.sources.files import Folder
from zonewise.workspace import get_checkpoint_dir

log = logging.getLogger(__name__)

INDEX_DIR_CONF_KEY = "zonewise.index.dir"


class Build(NamedTuple):
    """The path of a completed build and the metadata returned by its writer."""

    path: str
    facts: Mapping[str, Any]


class BuildCache:
    """Cached builds of one ``kind`` of artifact, keyed by the JSON-serializable values in ``key_parts``.

    A build is committed by writing a manifest next to it. Each build has a unique name, so concurrent
    jobs do not conflict, and an interrupted build is never visible to readers.
    """

    def __init__(self, spark: SparkSession, kind: str, *key_parts: Any):
        root = (
            spark.conf.get(INDEX_DIR_CONF_KEY, None)
            or f"{get_checkpoint_dir(spark)}/indexes"
        )
        cache_key = hashlib.sha256(json.dumps(key_parts).encode()).hexdigest()[:32]
        self._folder = Folder(spark, f"{root}/{kind}/{cache_key}")

    def latest(self) -> Build | None:
        """Return the latest build, or None if there is none or its files no longer match the manifest's size."""
        manifest_name = self._folder.last_match("*.json")
        if manifest_name is None:
            return None
        name = manifest_name.removesuffix(".json")
        manifest = json.loads(self._folder.read_text(manifest_name))
        is_intact = (
            self._folder.has(name) and self._folder.size(name) == manifest["bytes"]
        )
        return (
            Build(f"{self._folder.path}/{name}", manifest["facts"])
            if is_intact
            else None
        )

    def add(self, write_fn: Callable[[str], Mapping[str, Any]]) -> Build:
        """Create and commit a build. ``write_fn`` writes to the given path and returns the metadata to store."""
        name = f"{time.time_ns()}_{uuid4().hex[:12]}"
        path = f"{self._folder.path}/{name}"
        metadata = write_fn(path)
        manifest = json.dumps({"bytes": self._folder.size(name), "facts": metadata})
        self._folder.publish_text(f"{name}.json", manifest, draft=f"{name}.draft")
        log.info("built %s", path)
        return Build(path, metadata)
