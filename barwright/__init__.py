"""Daily market-price analytics on Apache Spark.

``operators`` and ``models`` contain DataFrame transformations, ``jobs`` and ``streaming`` use them
to read and publish tables, and ``queries`` runs both against a folder of input tables.
"""

import sys

from pyspark import cloudpickle

# Serialize the NumPy helpers with their tasks so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
