"""Operators that prepare text, vectors and web pages as training data.

Each module holds one operator as a DataFrame -> DataFrame function plus a
thin job ``name(spark, tables_dir)`` that applies it to a folder of tables:

* ``token_files``     token ids as patched frame-of-reference blocks
* ``mixing``          balanced sampling of sources to target weights
* ``toxicity``        recurrent toxicity scorer over overlapping windows
* ``vector_dedup``    near-duplicate vectors by product quantisation
* ``web_archive``     WARC files and a globally ordered capture index
* ``licenses``        licence scan by TF-IDF with directory inheritance
* ``url_filter``      URL allow/block rules and a boosted-tree fallback
* ``shingle_join``    exact n-gram Jaccard join by partition signatures
* ``decontaminate``   benchmark passages found by spaced seeds
* ``quality``         weak-label quality classifier
* ``packing``         sequences of a fixed size, planned by column generation
* ``filter_audit``    what text filters remove in every order of them
* ``token_alignment`` which tokens of two tokenizers cover the same text
"""
