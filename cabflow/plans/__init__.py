"""Preconfigured pipelines that run each job on the tables in a data directory.

Each plan takes ``(spark, data_dir)`` and returns the job's result. Streaming queries run until all
available input is processed. Output is written to a new directory under ``spark.checkpoint.dir``.

For plans expressible in standard SQL, ``sql/<plan>.sql`` holds the equivalent DuckDB query.
"""

import re
from importlib import resources


def load_plan_sql(name: str) -> str:
    """Load a plan's equivalent DuckDB query, which reads views named after the input tables.

    Each ``{other}`` placeholder is recursively expanded to the query of that name as a subquery.
    """
    template = (resources.files(__name__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{load_plan_sql(match[1])})", template
    )
