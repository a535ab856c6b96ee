"""fleetwear: remaining-useful-life analytics for engine fleets on Apache Spark.

The package turns per-cycle engine readings into labelled, standardized window features,
trains a random-forest regressor on them, scores in-service histories and reports accuracy.
Every step is a DataFrame transformation, so the same code runs on a laptop and on a cluster.

Subpackages:

- ``sources``: readers and writers (raw text lines, label files, saved model bundles, reports).
- ``functions``: column expressions shared by the operators (parsing, hashing, metrics).
- ``operators``: reusable DataFrame -> DataFrame steps (cleaning, labels, scaling, windows,
  features, split, ranking, metrics, distributions, the forest).
- ``plans``: whole jobs and table-level queries composed from the operators.
- ``streaming``: Structured Streaming versions of ingest and scoring.
"""

__all__ = ["schema"]
