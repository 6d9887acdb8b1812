"""Preparation of text corpora for language-model training: filtering, de-duplication, mixing, tokenising."""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their code, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
