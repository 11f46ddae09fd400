"""Jobs that prepare text corpora for training language models.

Every operator takes and returns DataFrames; functions that take ``(spark, tables_dir)``
run one over a folder of Parquet tables. Code that runs inside tasks is shipped with
them, so executors need numpy, pyarrow and the tokenizer libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
