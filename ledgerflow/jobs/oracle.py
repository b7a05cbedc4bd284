"""DuckDB statements that state what the jobs return, as an independent test.

Each ``<job>.sql`` file in this folder is one statement over the input tables,
registered as views under their table names.  A file whose first line is
``-- base: <name>`` continues the common table expressions of
``<name>_base.sql`` (it starts with ``SELECT`` or with ``, more_cte AS``).  In a
base, ``{name}`` stands for the expressions of another one.
Defaults: run and completion date 2024-12-06.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.dirname(__file__)


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
        return fh.read()


def _base(name: str) -> str:
    """Common table expressions, with those of other bases they refer to."""
    text = _read(name + "_base.sql").strip()
    return re.sub(r"\{([a-z]+)\}", lambda other: _base(other[1]), text)


def statement(job: str) -> str:
    """The full DuckDB statement of ``job``."""
    text = _read(job + ".sql")
    first, _, rest = text.partition("\n")
    if first.startswith("-- base:"):
        base = first.split(":", 1)[1].strip()
        return "WITH " + _base(base) + "\n" + rest
    return text


def oracle_statements() -> dict[str, str]:
    """All job statements by job name."""
    out = {}
    for f in sorted(os.listdir(SQL_DIR)):
        if f.endswith(".sql") and not f.endswith("_base.sql"):
            out[f[:-4]] = statement(f[:-4])
    return out
