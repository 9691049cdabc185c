"""Reference statements of what the queries return, written in DuckDB SQL.

Each ``.sql`` file sits beside the code of the query it describes and is named
after that query. The statements read the raw feeds as tables under their own
names; the test suite runs them with DuckDB and compares the rows with what
the Spark jobs return.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ["fleetstats.plans", "fleetstats.streaming"]


def reference_sql() -> dict[str, str]:
    """All reference statements, keyed by query name."""
    out: dict[str, str] = {}
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
