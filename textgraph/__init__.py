"""Spark jobs for line-oriented text, logs, sparse matrices and graphs.

Every public function takes and returns DataFrames (or writes them), and is built
from Spark SQL expressions so that Catalyst plans the work and it scales with the
cluster. Subpackages:

- ``functions``: column expressions shared by the jobs (trimming, word splitting,
  tab fields, global row numbering).
- ``sources``: readers and parsers for the raw line formats, with quarantine of
  malformed lines, the rank-line text sink, and a small snapshot table for upserts.
- ``operators``: the analyses themselves (word statistics, log search, hit rates,
  matrix shapes, neighbour shares, PageRank).
- ``plans``: named queries over a folder of tables, and end-to-end jobs.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
