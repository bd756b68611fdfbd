"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file is named for the query whose result it states and
runs over views named after the input tables.  Files whose first line is
``-- uses: typed exports`` continue the typed-export views of
``_typed_exports.sql`` (which opens the WITH list), so they start either
with more views (``, name AS (...)``) or with the final SELECT.  A file
whose only line is ``-- equals: <query>`` states that its query returns the
same rows as that other query (a whole job returning its main table).  The
test suite compares each query's Spark result with its SQL over the same
input.
"""

from __future__ import annotations

from importlib import resources

USES_TYPED = "-- uses: typed exports"
EQUALS = "-- equals: "


def reference_sql() -> dict[str, str]:
    files = resources.files(__package__)
    prelude = files.joinpath("_typed_exports.sql").read_text(encoding="utf-8")
    out, same = {}, {}
    for item in files.iterdir():
        name = item.name
        if not name.endswith(".sql") or name.startswith("_"):
            continue
        body = item.read_text(encoding="utf-8")
        if body.startswith(EQUALS):
            same[name[:-4]] = body[len(EQUALS):].strip()
        else:
            out[name[:-4]] = prelude + body if body.startswith(USES_TYPED) else body
    out.update({name: out[other] for name, other in same.items()})
    return out
