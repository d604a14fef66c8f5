"""docflow: move document collections into and out of Spark.

The library extracts a collection into a DataFrame or SQL view with inferred
or declared columns, handles empty collections, attaches column metadata from
a declared schema, repartitions and caches the result, loads tables back
under the four save modes, reports run statistics and reconciles two
datasets row by row.  It uses only the public DataFrame and data source APIs.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

# Python UDFs of this package run on executors that may not have it
# installed; shipping its functions by value makes them self-contained.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["__version__"]
__version__ = "0.1.0"
