"""Reference SQL (DuckDB dialect) that states what some jobs return.

The statements read the landed tables registered as views under their own
names.  They are written independently of the Spark plans and serve as test
oracles; a shared block of cleaned inputs and the keyed match is spliced in.
"""

from __future__ import annotations

from importlib import resources

_PACKAGE = "fieldsales.plans.sql"


def _read(name: str) -> str:
    return resources.files(_PACKAGE).joinpath(name).read_text(encoding="utf-8")


def statement(name: str) -> str:
    """The reference SQL of one job, with the shared cleaned inputs spliced in."""
    body = _read(f"{name}.sql")
    shared = _read("_clean_inputs.sql")
    shared = "\n".join(line for line in shared.splitlines() if not line.startswith("--"))
    return body.replace("{clean_inputs}", shared.strip())


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(_PACKAGE).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))
