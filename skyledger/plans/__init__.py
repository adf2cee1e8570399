"""Predefined plans that run each job and report over a directory of input files.

Each plan takes `(spark, data_dir)` and returns a DataFrame; see `sources.dataset` for the
directory layout. Plans that write data use a new warehouse under `spark.checkpoint.dir`. Where a
plan can be expressed in SQL, `sql/<name>.sql` provides an independent DuckDB implementation.
"""

from importlib.resources import files

_SQL_DIR = files(__name__) / "sql"


def has_sql(name: str) -> bool:
    """Return whether the named plan has an equivalent SQL file."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_equivalent_sql(name: str) -> str:
    """Load the named plan's SQL as a single DuckDB statement over views of the input tables."""
    shared_sql, query = (
        (_SQL_DIR / f"{stem}.sql").read_text("utf-8") for stem in ("_shared", name)
    )
    return f"{shared_sql}\nSELECT * FROM (\n{query})"
