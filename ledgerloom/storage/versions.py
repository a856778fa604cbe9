"""Version manifests that track the data folders of a table.

Every write goes to a new folder under ``data/``. It becomes visible only when a small manifest
listing the table's current folders is published, so an interrupted run leaves the table unchanged.
"""

import json
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from ledgerloom.storage.files import HadoopFileSystem

WRITE_COLUMN = "write_id"

# Spark's placeholder for a null or empty partition value in a folder name.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Partition = tuple[str, ...]


@dataclass(frozen=True)
class Version:
    """A table snapshot. Each folder is ``write_id=.../`` followed by a partition path."""

    number: int
    columns: dict[str, str]
    folders: list[str]
    notes: dict = field(default_factory=dict)

    def folders_in(self, partitions: set[Partition]) -> list[str]:
        return [folder for folder in self.folders if partition_of(folder) in partitions]

    def folders_outside(self, partitions: set[Partition]) -> list[str]:
        return [
            folder for folder in self.folders if partition_of(folder) not in partitions
        ]


def partition_of(folder: str) -> Partition:
    """Parse the partition values from a folder path, as strings."""
    values = (unquote(segment.partition("=")[2]) for segment in folder.split("/")[1:])
    return tuple("" if value == _HIVE_DEFAULT_PARTITION else value for value in values)


def read_latest_version(fs: HadoopFileSystem, table_path: str) -> Version | None:
    manifests = fs.matching(table_path, "versions/*.json")
    return (
        Version(**json.loads(fs.read_text(f"{table_path}/{manifests[-1]}")))
        if manifests
        else None
    )


def publish_version(fs: HadoopFileSystem, table_path: str, version: Version) -> None:
    path = f"{table_path}/versions/{version.number:010d}.json"
    fs.publish_text(path, json.dumps(asdict(version), indent=1))


def find_unreferenced_folders(fs: HadoopFileSystem, table_path: str) -> list[str]:
    """List folders left by old versions and interrupted runs, for a retention policy to remove.

    An in-progress write looks like an interrupted one, so call this only while no job is running.
    """
    version = read_latest_version(fs, table_path)
    referenced = set(version.folders if version else [])
    depth = max((folder.count("/") for folder in referenced), default=0)
    folders = fs.matching(f"{table_path}/data", f"{WRITE_COLUMN}=*" + "/*=*" * depth)
    return [
        f"{table_path}/data/{folder}" for folder in folders if folder not in referenced
    ]
