"""Spark analytics of profiling-float ocean measurements.

Subpackages:

- ``sources``: readers of landed readings, the profile listing and the float
  registry; result writers and the shared output folder.
- ``functions``: column expressions (number parsing, depth bands, month keys).
- ``operators``: DataFrame-to-DataFrame operators (cleaning, summaries,
  distributions, sampling, models, clusters, versions, registry joins).
- ``plans``: jobs that read the tables in a folder and return one result.
- ``streaming``: Structured Streaming jobs over landed files.
"""

__version__ = "0.1.0"
