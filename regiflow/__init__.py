"""regiflow: business-registry ETL on Apache Spark.

Lands daily tax-registry snapshots, monthly factory files and raw registry API
responses; normalises Traditional Chinese text and ROC-calendar dates; tags and
quarantines rows that break quality rules; appends only new or changed records
to append-only histories; and reports on every layer. Everything is expressed as
DataFrame / Structured Streaming jobs so that Catalyst plans the work.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions of this package that run on Python workers (pandas UDFs, mapInPandas
# steps) travel by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
