"""DuckDB reference SQL for the reports, used to test them.

Each ``sql/<name>.sql`` file states, in plain SQL over the exported tables,
what the report of the same name returns. Shared definitions (the validated
and conformed sales of every run date) live in ``sql/common_*.sql`` files and
are spliced in where a file has a ``-- with: <fragment>`` line.
"""

from __future__ import annotations

from importlib import resources

FOLDER = resources.files("tallyhouse.plans") / "sql"


def _expand(text: str) -> str:
    lines = []
    for line in text.splitlines():
        if line.startswith("-- with: "):
            lines.append(_expand((FOLDER / f"{line[9:].strip()}.sql").read_text()).rstrip().rstrip(","))
            lines.append(",")
        else:
            lines.append(line)
    return "\n".join(lines)


def reference_sql(name: str) -> str:
    """The reference SQL of one report, with shared fragments spliced in."""
    return _expand((FOLDER / f"{name}.sql").read_text())


def reference_sql_texts() -> dict[str, str]:
    """Reference SQL of every report that has one, by report name."""
    names = sorted(p.name[:-4] for p in FOLDER.iterdir() if p.name.endswith(".sql") and not p.name.startswith("common_"))
    return {n: reference_sql(n) for n in names}
