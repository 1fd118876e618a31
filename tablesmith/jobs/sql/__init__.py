"""DuckDB SQL stating what a job returns, one file per job.

Each file reads the stored tables as views named after them; the tests run
it and compare its rows with the Spark job's.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
