"""Reference SQL implementations of the jobs, for DuckDB.

A `.sql` file next to a job defines its expected result as simply as possible, without regard for
scale, and the tests compare the job against it. `$name` in a statement expands to the contents of
`name.sql`.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from pathlib import Path
from string import Template


class SqlStatementRegistry(Mapping[str, str]):
    """Fully expanded SQL statements by name, from this package and any additional folders."""

    def __init__(self, *folders: Path) -> None:
        roots = (Path(__file__).parent, *folders)
        self._files = {
            file.stem: file for root in roots for file in sorted(root.rglob("*.sql"))
        }

    def __getitem__(self, name: str) -> str:
        return Template(self._files[name].read_text(encoding="utf-8")).substitute(self)

    def __iter__(self) -> Iterator[str]:
        return iter(self._files)

    def __len__(self) -> int:
        return len(self._files)
