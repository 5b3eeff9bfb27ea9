"""Jobs that prepare text corpora for language-model training: language labels, deduplication by
line, passage and document, personal data, benchmark decontamination, URL lists, vector search
and source mixing."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
