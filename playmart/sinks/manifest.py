"""Versioned manifest files that list the data folders of each table in a store."""

import json
from dataclasses import asdict, dataclass, field

from playmart.files import Folder
from playmart.sinks.table import Table


class StoreError(Exception):
    """Raised when a store operation is rejected or fails."""


class ConcurrentWriteError(StoreError):
    """Raised when another job commits to the store during this transaction."""


@dataclass
class Manifest:
    """A versioned snapshot of a store's table definitions, data folders and job progress markers."""

    version: int = 0
    tables: dict[str, Table] = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)


def _manifest_path(version: int) -> str:
    return f"_commits/{version:012d}.json"


def read_latest_manifest(root: Folder, cached: Manifest) -> Manifest:
    """Read the latest manifest under `root`, or return `cached` if no newer version exists."""
    if not root.exists(_manifest_path(cached.version + 1)):
        return cached
    content = json.loads(root.read_text(root.last_matching("_commits/*.json")))
    tables = {
        name: Table(**definition) for name, definition in content.pop("tables").items()
    }
    return Manifest(tables=tables, **content)


def publish_manifest(root: Folder, manifest: Manifest) -> None:
    """Commit `manifest` with a single rename. If two jobs commit the same version, one fails."""
    try:
        root.create_text(
            _manifest_path(manifest.version), json.dumps(asdict(manifest), indent=1)
        )
    except FileExistsError as error:
        raise ConcurrentWriteError(
            f"another job has written to {root.location}"
        ) from error
