"""Medical-billing data jobs on Apache Spark: ingest, repair, validate, reconcile and export claims."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few helpers that run inside tasks work without installing this package on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
