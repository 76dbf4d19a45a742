"""Preparing text corpora for language-model training.

Every operator takes and returns DataFrames of documents (``doc_id``, ``text``
and whatever other columns they have). Functions that run on executors are
sent with the job, so executors need numpy and pyarrow but no copy of this
package.

* ``language``     language identification by nearest centroids
* ``fluency``      language-model scores from a bidirectional window network
* ``toxicity``     a factorization machine over hashed terms
* ``fingerprints`` MinHash signatures and the near copies they find
* ``token_groups`` near-duplicate components by a token-group matrix
* ``suffixes``     repeated byte strings by a depth-limited radix sort
* ``passages``     repeated word passages by difference-cover anchors
* ``neighbours``   nearest vectors through projections and a kd-tree
* ``tokens``       byte-level BPE encoding and decoding
* ``mixing``       mixing sources to target weights
* ``token_counts`` token counts by merging on a heap
* ``conversations`` cheapest repair of conversations whose turns are out of order
* ``clusters``     clusters of vectors around moving centroids
* ``queries``      the jobs over a folder of tables
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
