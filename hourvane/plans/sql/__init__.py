"""DuckDB reference queries that define the plans' expected results over the input tables.

The queries favor obvious correctness over performance and share no code with the plans.
A `$name` placeholder expands to the subquery in `shared/name.sql`. That directory also holds
reference queries for the exact parts of plans that return approximate results.
"""

from pathlib import Path
from string import Template

_FOLDER = Path(__file__).parent


def load_statements() -> dict[str, str]:
    """Load all reference queries with placeholders expanded, keyed by plan name."""
    return {
        sql_file.stem: _read(sql_file) for sql_file in sorted(_FOLDER.glob("*.sql"))
    }


def load_subquery(name: str) -> str:
    """Load a shared subquery with its placeholders expanded."""
    return _read(_FOLDER / "shared" / f"{name}.sql")


def _read(sql_file: Path) -> str:
    template = Template(sql_file.read_text(encoding="utf-8"))
    return template.safe_substitute(
        {n: f"(\n{load_subquery(n)})" for n in template.get_identifiers()}
    )
