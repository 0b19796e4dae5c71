"""gaugeflow: Spark jobs that ingest river-gauge JSON feeds and analyse the landed readings.

The package turns station documents (nested JSON, one per poll) into typed
reading rows, lands them in versioned tables with a commit log, and answers
operational and hydrological questions over those tables.  Every job is a
DataFrame transformation, so the same code runs as a batch job or inside a
Structured Streaming query.
"""

import sys

from pyspark import cloudpickle

# Python functions shipped to executors (the few pandas UDFs, the HTTP
# fetcher, the session state function) are pickled with their code, so
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
