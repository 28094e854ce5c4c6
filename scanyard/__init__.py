"""scanyard: a Spark-native engine for scanned-document intake and review.

Files arrive in an inbox, pages are decoded, cleaned and recognised, and each
document is classified and stored in a table that reviewers search, sort,
count and flag.  Every step here is a DataFrame or Structured Streaming job;
see the README for the map of modules.
"""

import sys

from pyspark import cloudpickle

# Spark sends Python functions to its workers by pickling them.  Functions of this package
# travel by value, so executors run the page and stream jobs without the package being
# installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session", "config", "schemas"]
