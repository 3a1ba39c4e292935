"""Preparation of text corpora and embeddings for training language models.

Tokenisation, packing, exact and near de-duplication, language and toxicity labels,
sharding and nearest neighbours, each as functions from DataFrames to DataFrames.  The helpers that run in
Python workers travel with their jobs by value, so executors need no copy of this package.
"""

from pyspark import cloudpickle

from tidepool.llm import (alignment, bpe, conversations, embedding_dedup, language, licences, minhash_dedup, neighbours, packing, repeats,
                          shingles, toxicity)

for _module in (alignment, bpe, conversations, embedding_dedup, language, licences, minhash_dedup, neighbours, packing, repeats, shingles, toxicity):
    cloudpickle.register_pickle_by_value(_module)
