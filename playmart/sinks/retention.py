"""Retention and cleanup of superseded table versions in a store.

Only folders created by this process are deleted. Ownership is tracked in memory rather than read
from a manifest or directory listing, so a wrong location or edited file cannot cause other data
to be deleted. Cleanup of earlier runs is left to the operator; see `Store.unused_folders`.
"""

import threading
import time
import uuid
from collections import defaultdict, deque
from collections.abc import Collection
from functools import cache

from playmart.files import Folder


def load_of(folder: str) -> str:
    """Return a folder's load prefix, e.g. 'songs/load=1' for 'songs/load=1/year=1999'."""
    return "/".join(folder.split("/")[:2])


class LoadTracker:
    """Tracks the loads this process wrote to a store and which folders have been superseded."""

    def __init__(self):
        self._made: set[str] = set()
        self._versions: dict[str, deque[Collection[str]]] = defaultdict(deque)
        self._lock = threading.Lock()

    def new_load(self, table_name: str) -> str:
        """Generate and register a unique folder path for a new load into a table."""
        timestamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        load_path = f"{table_name}/load={timestamp}-{uuid.uuid4().hex[:12]}"
        self._made.add(load_path)
        return load_path

    def retire(self, table_name: str, folders: Collection[str]) -> None:
        """Mark `folders` as belonging only to a superseded version of the table."""
        with self._lock:
            self._versions[table_name].append(folders)

    def expire(self, root: Folder, table_name: str, keep_versions: int) -> None:
        """Delete this process's folders in all but the latest `keep_versions` superseded versions."""
        with self._lock:
            versions = self._versions[table_name]
            while len(versions) > keep_versions:
                for folder in versions[0]:
                    if load_of(folder) in self._made:
                        root.remove_own(folder)
                versions.popleft()


@cache
def own_loads(location: str) -> LoadTracker:
    """Return the process-wide LoadTracker shared by all handles to the store at `location`."""
    return LoadTracker()
