"""Reference SQL of the jobs that plain SQL can state, for checking results.

Each ``<job>.sql`` file beside this module computes what the job of the same
name returns, over the same tables registered as views under their names.
The statements use only portable SQL plus ``timezone()`` and ``epoch()``,
and serve as independent checks of the Spark plans (for example with an
embedded engine in tests); the jobs never run them.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files("voltlake.plans").joinpath("sql", f"{name}.sql").read_text()
