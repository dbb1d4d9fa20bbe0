"""Preparing text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames.  Documents have the
columns ``doc_id, text`` at least; further columns are ignored.  Intermediate
tables go to the folder named by ``spark.checkpoint.dir``.

* ``repeats``     passages that repeat across documents
* ``packing``     training sequences under several limits at once
* ``embeddings``  near-duplicate vectors
* ``language``    language of a text
* ``jaccard``     near-duplicate texts by shared word shingles
* ``secrets``     credentials and their linked parts
* ``toxicity``    a linear toxicity model
* ``copies``      exact copies
* ``bpe``         byte-pair encoding and decoding
* ``shards``      balanced shards
* ``repair``      structure of conversations
* ``prefixes``    beginnings that conversations share
* ``personal``    personal data, by form and by context
* ``queries``     one function per query, taking (spark, data_dir)
"""
