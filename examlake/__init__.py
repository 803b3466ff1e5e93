"""examlake: exam-candidate data lake jobs on Spark.

The package turns delivered candidate files into typed Parquet datasets,
masks identifiers, builds per-state and per-school profiles, applies score
revisions, analyses answer sheets and publishes results as catalog tables.
Every operator is a lazy DataFrame transformation planned by Catalyst; jobs
in ``examlake.plans`` compose them over a lake with landing, processing and
consumer zones; ``python -m examlake`` runs the ingest and the whole dataflow
from a shell.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
