"""Equivalent DuckDB queries for validating job output on a single machine.

A job's query is ``sql/<job>.sql`` in the job's package. It reads the crawl tables through views of
the same names, and may use the common table expressions in ``operators/sql/card_facts.sql``.
The queries are written to be easy to verify, not to scale.
"""

from pathlib import Path

from lotline.functions.text import WHITESPACE_CHARS

_PACKAGE_DIR = Path(__file__).parent
_COMMON_SQL_PATH = _PACKAGE_DIR / "operators" / "sql" / "card_facts.sql"


def load_sql_equivalents() -> dict[str, str]:
    """Return the full query of each job that has one, keyed by job name. ``{space}`` expands to Unicode whitespace."""
    common_ctes = _COMMON_SQL_PATH.read_text("utf-8")
    return {
        path.stem: f"WITH {common_ctes}SELECT * FROM (\n{path.read_text('utf-8')})".replace(
            "{space}", WHITESPACE_CHARS
        )
        for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
        if path != _COMMON_SQL_PATH
    }
