"""Operators that prepare a text corpus for training a language model.

``language_id``      detect each document's language with a byte-level convolutional network
``exact_dedup``      find exact duplicates in a stream of files
``jaccard_join``     match near-duplicate documents by Jaccard similarity of word shingles
``substring_dedup``  remove repeated passages, keeping the first occurrence
``lm_scoring``       score documents with an n-gram model of the corpus
``licenses``         detect licence statements
``mixing``           resample and shuffle documents to match target source weights
``pieces``           encode and decode SentencePiece pieces, including n-best segmentations
``token_counts``     count tokens per document and per field or section
``infilling``        move each document's middle to its end, for fill-in-the-middle training
``token_store``      write token IDs as indexed ORC files, and read documents or ranges back
``neighbours``       search embeddings by inner product
``vector_codes``     quantize embeddings to one byte per subvector
``queries``          apply each operator to a directory of tables

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
