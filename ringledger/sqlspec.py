"""Reference SQL for the expected result of each query.

Each package stores its statements in its ``sql`` folder. They are written for DuckDB and are not
optimised: their purpose is to validate the Spark jobs against an independent implementation.
A statement declares its dependencies in a ``-- uses: first, second`` line.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


class StatementRegistry(Mapping[str, str]):
    """Mapping from statement name to executable SQL, loaded from this library and ``extra_roots``."""

    def __init__(self, *extra_roots: Path) -> None:
        roots = (Path(__file__).parent, *extra_roots)
        files = sorted(path for root in roots for path in root.glob("*/sql/*.sql"))
        self._texts = {path.stem: path.read_text(encoding="utf-8") for path in files}

    def __getitem__(self, name: str) -> str:
        ctes = ",\n".join(
            f"{cte_name} AS (\n{self._texts[cte_name]})"
            for cte_name in dict.fromkeys(self._parts(name))
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def __iter__(self) -> Iterator[str]:
        return iter(self._texts)

    def __len__(self) -> int:
        return len(self._texts)

    def _parts(self, name: str) -> Iterator[str]:
        for line in _USES_PATTERN.findall(self._texts[name]):
            for dependency in line.split(","):
                yield from self._parts(dependency.strip())
        yield name
