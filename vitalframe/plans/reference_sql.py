"""DuckDB SQL stating what some queries return, used to test them.

Each ``<query>.sql`` file in the ``sql`` folder beside this module reads the
source tables as views of the same name.  A file may also read the result of
another file by that file's name (``stg_customers``);
:func:`reference_sql` inlines those as common table expressions.  The SQL is
written from the rules, independently of the Spark plans.
"""

from __future__ import annotations

import re
from importlib import resources


def _files() -> dict[str, str]:
    folder = resources.files(__package__).joinpath("sql")
    out = {}
    if folder.is_dir():
        for f in sorted(folder.iterdir(), key=lambda p: p.name):
            if f.name.endswith(".sql"):
                out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return out


def _uses(text: str, names) -> list[str]:
    return [n for n in names if re.search(rf"\b{re.escape(n)}\b", text)]


def reference_sql() -> dict[str, str]:
    """Query name -> self-contained DuckDB SQL over the source tables."""
    files = _files()
    out = {}
    for name, text in files.items():
        order: list[str] = []

        def visit(n: str, seen: tuple[str, ...]) -> None:
            for dep in _uses(files[n], [d for d in files if d != n]):
                if dep in seen:
                    raise ValueError(f"cyclic reference between {seen} and {dep}")
                visit(dep, seen + (dep,))
                if dep not in order:
                    order.append(dep)

        visit(name, (name,))
        if order:
            ctes = ",\n".join(f"{d} AS (\n{files[d]}\n)" for d in order)
            out[name] = f"WITH {ctes}\nSELECT * FROM (\n{text}\n) AS q"
        else:
            out[name] = text
    return out
