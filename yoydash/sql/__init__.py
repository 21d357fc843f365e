"""DuckDB SQL that states what several jobs return, for testing them.

Each ``NAME.sql`` holds the final part of one query. Its first line may name
shared fragments (``-- uses: a, b``), whose common table expressions are put
in front of it; fragments are the files whose names start with ``_`` (their
leading comment lines are skipped). The
SQL reads the source tables as views named after them and uses the default
report date.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _body(fragment: str) -> str:
    """A fragment without its leading comment lines."""
    lines = fragment.splitlines()
    while lines and lines[0].startswith("--"):
        lines.pop(0)
    return "\n".join(lines)


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))


def load(name: str) -> str:
    """The complete SQL of query ``name``."""
    body = _text(name)
    first, _, rest = body.partition("\n")
    if not first.startswith("-- uses:"):
        return body
    fragments = [f.strip() for f in first[len("-- uses:"):].split(",") if f.strip()]
    ctes = ",\n".join(_body(_text(f"_{f}")).strip().rstrip(",") for f in fragments)
    rest = rest.lstrip()
    if rest.upper().startswith("WITH "):
        return f"WITH {ctes},\n{rest[5:]}"
    return f"WITH {ctes}\n{rest}"
