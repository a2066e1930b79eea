"""Turn a vehicle-leasing supplier's invoice lines into balanced ledger postings with Spark."""

import sys

from pyspark import cloudpickle

# Pickle the Python helpers used in tasks by value, so this package does not need to be installed
# on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
