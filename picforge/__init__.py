"""picforge: build labelled image datasets and enrich catalogue tables with Spark.

The package separates *deciding* from *acting*.  Deciding (which pictures
belong to a dataset, which rows still need a URL, which jobs finished) is
plain DataFrame code that Catalyst optimizes.  Acting (resolving URLs,
fetching bytes, writing files, parsing HTML pages) runs on executors and
reports every failure as a row instead of stopping the job.

Subpackages:

- ``functions``: column expressions (JSON paths, URL and path building,
  regex rules, status-time parsing).
- ``operators``: DataFrame operators (filters, joins, group sizes, ranking,
  HTML extraction, file writing, URL resolution, keyed updates, validation).
- ``sources``: table reading with declared schemas, dataset-folder
  inventory, JDBC staging and merge.
- ``plans``: end-to-end jobs; each ``name(spark, tables_dir)`` function reads
  the tables it needs from a folder of Parquet files and returns a DataFrame.
- ``streaming``: incremental versions of the status report and the
  resolver-reply cache.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run on executors (HTML parsing, file writing, requests) are
# shipped with each task by value, so executors need no copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
