"""Run the library's oracle SQL files in DuckDB over a data folder."""

from __future__ import annotations

import importlib
import pkgutil
from pathlib import Path

import duckdb

import payrisk
import payrisk.plans

TABLES = ("payments", "model_scores", "model_decisions", "feed_files", "file_checksums")


def sql_files() -> dict:
    root = Path(payrisk.__file__).parent
    return {p.stem: p for p in sorted(root.rglob("*.sql"))}


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    con.execute("SET TimeZone = 'UTC'")
    return con


def plan_function(name: str):
    """The plan function named like the SQL file, searched in payrisk.plans modules."""
    for mod in pkgutil.iter_modules(payrisk.plans.__path__):
        m = importlib.import_module(f"payrisk.plans.{mod.name}")
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)
