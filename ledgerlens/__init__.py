"""Spark jobs for double-entry ledger analytics: valuation, spending, net worth,
portfolio holdings and retirement planning over many ledgers at once."""

import sys

from pyspark import cloudpickle

# Python workers may not have this package installed; ship the code of the few
# Python functions used inside tasks with the tasks themselves.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
