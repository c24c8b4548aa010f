"""Mappings from JSON fields to staging columns."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, replace

from playmart.schema import STAGING_EVENTS, STAGING_SONGS
from playmart.warehouse import TableSpec

_KEY_PATTERN = r"[\w -]+"
_PATH_STEP_PATTERN = re.compile(rf"""\.({_KEY_PATTERN})|\[['"]({_KEY_PATTERN})['"]\]""")


@dataclass(frozen=True, eq=False)
class RecordFormat:
    """Mapping from a source's JSON records to a staging table.

    Attributes:
        source: The source name used when reporting invalid records.
        paths: The case-sensitive JSON path for each table column, in column order:
            `$.key`, `$['key']`, or a chain of these for nested objects.
        cut_text: Whether to truncate strings that exceed the column width instead of rejecting the record.
    """

    source: str
    table: TableSpec
    paths: tuple[str, ...]
    cut_text: bool = False

    def __post_init__(self) -> None:
        if len(self.paths) != len(self.table.columns):
            raise ValueError(
                f"{self.table.name} has {len(self.table.columns)} columns, got {len(self.paths)} paths"
            )
        for path in self.paths:
            if not re.fullmatch(rf"\$({_PATH_STEP_PATTERN.pattern})+", path):
                raise ValueError(f"not a path of object keys: {path}")

    def with_paths_document(self, document: str) -> RecordFormat:
        """Return a copy that uses the paths in a JSONPaths document: `{"jsonpaths": ["$['key']", ...]}`."""
        return replace(self, paths=tuple(json.loads(document)["jsonpaths"]))

    @property
    def keys(self) -> dict[str, list[str]]:
        """Mapping from each column name to the keys in its JSON path."""
        key_paths = (
            [dotted or quoted for dotted, quoted in _PATH_STEP_PATTERN.findall(path)]
            for path in self.paths
        )
        return dict(zip(self.table.columns, key_paths, strict=True))


def _camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)


# Log records use camelCase column names as JSON keys; song files use the column names unchanged.
LOG_FORMAT = RecordFormat(
    "log",
    STAGING_EVENTS,
    tuple(f"$.{_camel_case(name)}" for name in STAGING_EVENTS.columns),
)
SONG_FORMAT = RecordFormat(
    "song",
    STAGING_SONGS,
    tuple(f"$.{name}" for name in STAGING_SONGS.columns),
    cut_text=True,
)
