"""quarry: Spark-native batch and streaming analytics for three kinds of work.

* Flight performance reporting over airline on-time records: carrier
  punctuality, airport taxi times and cancellation reasons, overall, per year
  and cumulatively by year.
* Word-pair statistics over plain-text corpora: cleaning, tokenizing, word and
  adjacent-pair counts, odds-like and conditional pair scores, document
  co-occurrence and cheap estimates of all of these.
* Completeness checks that find the members of an expected set (a 52-card
  deck) missing from each group of a table.

Everything is a ``DataFrame -> DataFrame`` transformation made of Spark's
built-in expressions, so Catalyst prunes columns, pushes filters into the
Parquet scan and plans partial aggregation before every shuffle.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions shipped to executors (pandas UDFs, mapInPandas kernels)
# travel by value, so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
