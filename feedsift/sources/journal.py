"""A file-based journal that running tasks use to persist responses and signal each other to pause.

Tasks access it through a PyArrow file system: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

from pyarrow.fs import FileSelector, FileSystem, FileType

# Spark's readers skip names that begin with an underscore.
_PAUSES_NAME = "_pauses"
_TEMP_NAME = "_draft"


class Journal:
    """One task's view of the journal directory for a wave of requests. The directory must already exist."""

    def __init__(self, uri: str, task_id: int) -> None:
        self._system, root_dir = FileSystem.from_uri(uri)
        self._own = f"{root_dir}/task-{task_id}"
        self._pauses = f"{root_dir}/{_PAUSES_NAME}"
        self._n_pauses_seen = 0
        if self._system.get_file_info(root_dir).type != FileType.Directory:
            raise FileNotFoundError(
                f"This executor cannot see {uri}; replies need a shared folder."
            )
        for path in (self._own, self._pauses):
            self._system.create_dir(path)

    def saved(self) -> Iterator[dict]:
        """Yield the rows saved by previous attempts of this task."""
        for file_info in self._system.get_file_info(FileSelector(self._own)):
            if not file_info.base_name.startswith(_TEMP_NAME):
                with self._system.open_input_stream(file_info.path) as stream:
                    yield from map(json.loads, stream.read().splitlines())

    def save(self, rows: list[dict]) -> None:
        """Atomically write `rows` to a new JSON Lines file."""
        file_name = f"{uuid.uuid4().hex}.json"
        with self._system.open_output_stream(
            f"{self._own}/{_TEMP_NAME}-{file_name}"
        ) as stream:
            stream.write("\n".join(map(json.dumps, rows)).encode())
        self._system.move(
            f"{self._own}/{_TEMP_NAME}-{file_name}", f"{self._own}/{file_name}"
        )

    def ask_for_pause(self) -> None:
        self._system.open_output_stream(f"{self._pauses}/{uuid.uuid4().hex}").close()

    def is_pause_due(self) -> bool:
        """Return whether any task has requested a pause since this task last checked."""
        previous_count, self._n_pauses_seen = self._n_pauses_seen, len(
            self._system.get_file_info(FileSelector(self._pauses))
        )
        return self._n_pauses_seen > previous_count
