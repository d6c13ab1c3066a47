"""Fraud-screening analytics on Spark: from raw payment extracts to profit-optimal decisions."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few numpy helpers used in tasks are serialized with them.
# Executors need numpy, pandas and pyarrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
