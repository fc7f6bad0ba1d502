"""Independent DuckDB reference queries for the jobs, over views named after the exports.

The queries live in the `sql` directory next to each job and are used to validate its output. A line
`-- include: name` expands to the contents of `_name.sql`, which holds SQL shared between queries.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"^-- include: (\w+)$", re.MULTILINE)


def statements(*extra_package_dirs: Path) -> dict[str, str]:
    """Load queries from this library and any extra packages, by job name, with includes expanded."""
    package_dirs = (Path(__file__).parent, *extra_package_dirs)
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8").strip()
        for package_dir in package_dirs
        for path in package_dir.glob("**/sql/*.sql")
    }

    def expand_includes(name: str) -> str:
        return _INCLUDE_PATTERN.sub(
            lambda match: expand_includes(f"_{match[1]}"), sql_by_name[name]
        )

    return {
        name: expand_includes(name)
        for name in sorted(sql_by_name)
        if not name.startswith("_")
    }
