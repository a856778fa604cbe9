"""Fault injection that interrupts a job just before or after it publishes a table version."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from ledgerloom.storage import stored
from ledgerloom.storage.files import HadoopFileSystem
from ledgerloom.storage.table import Table
from ledgerloom.storage.versions import Version, publish_version

_INJECTED_FAILURE_MESSAGE = "stopped on purpose"


@contextmanager
def stopped_at(table: Table, after_publishing: bool = False) -> Iterator[None]:
    """Inject a failure once the files for a new version of ``table`` have been written.

    The enclosed block is expected to raise the injected error.
    """

    def failing_publish(fs: HadoopFileSystem, path: str, version: Version) -> None:
        is_target = path.endswith(f"/{table.name}")
        if after_publishing or not is_target:
            publish_version(fs, path, version)
        if is_target:
            raise InterruptedError(_INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(stored, "publish_version", failing_publish)
        yield
