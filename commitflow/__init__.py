"""commitflow: turn the Git history of a fleet of repositories into analytics tables on Spark.

Operators take and return DataFrames keyed by ``repo_id`` (forks share object ids, so an
oid alone identifies nothing).  The subpackages are:

- ``functions``: column expressions (message split, local timestamps, names, id checks).
- ``operators``: table-level operators (ancestor closure, ref resolution, tree diff,
  line counts, checkpoints, enrichment, rotation).
- ``sources``: typed loading of the history tables and the JSON Lines sink.
- ``plans``: whole extraction jobs and reports, composed from the operators.
- ``streaming``: continuous ingestion driven by a push log of ref movements.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside Spark tasks (closures, pandas and Arrow callbacks) are
# shipped to executors by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
