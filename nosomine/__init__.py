"""Mine gene-disease associations from papers and validate them against curated disease names."""

import sys

from pyspark import cloudpickle

from nosomine.settings import Settings

__all__ = ["Settings"]

# Pickle by value so that the few helpers that run in Python workers are serialized with their
# tasks. Executors need numpy and pyarrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
