"""Reference SQL (DuckDB dialect) stating what each job returns, used to test the jobs.

Each file ``sql/<job>.sql`` reads the stored tables as views named after
them; parameters take their default values (see ``civicledger.config``).
Files starting with ``_`` are shared common-table-expression fragments that a
file pulls in with ``-- include: <fragment>`` lines; files starting with
``exact_`` hold exact figures that approximate jobs are checked against.
"""

from __future__ import annotations

from importlib import resources

_FOLDER = "sql"


def _text(name: str) -> str:
    return (resources.files("civicledger.plans") / _FOLDER / f"{name}.sql").read_text(encoding="utf-8")


def _fragments(text: str, seen: list[str]) -> list[str]:
    for line in text.splitlines():
        if line.startswith("-- include: "):
            name = line.split(":", 1)[1].strip()
            if name not in seen:
                _fragments(_text(name), seen)
                seen.append(name)
    return seen


def reference_sql(name: str) -> str:
    """The complete statement for one job, with its fragments expanded into a WITH clause."""
    body = _text(name)
    parts = [_text(f) for f in _fragments(body, [])]
    if not parts:
        return body
    strip = lambda t: "\n".join(line for line in t.splitlines() if not line.startswith("-- include: "))
    return "WITH " + ",\n".join(strip(p).strip() for p in parts) + "\n" + strip(body).strip()


def load_reference_sql(prefix: str = "") -> dict[str, str]:
    """Statements of every job (``prefix='exact_'`` for the exact figures)."""
    folder = resources.files("civicledger.plans") / _FOLDER
    names = sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
    if prefix:
        names = [n for n in names if n.startswith(prefix)]
    else:
        names = [n for n in names if not n.startswith(("_", "exact_"))]
    return {n: reference_sql(n) for n in names}
