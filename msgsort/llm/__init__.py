"""Operators for preparing language-model training data.

Each module holds one operator as a function from DataFrames to a DataFrame:

* ``toxicity`` -- ordinal severity model over sparse text features
* ``language`` -- page language from text, markup, address and host evidence
* ``simhash`` -- near-duplicate documents by fingerprint distance
* ``recurrent`` -- gated recurrent language model scores
* ``urls`` -- allow and block rules over page addresses
* ``lines`` -- lines that repeat across documents
* ``leakage`` -- test items contained in documents
* ``repeats`` -- byte strings that repeat anywhere in the corpus
* ``mixing`` -- training mixtures with target weights per source
* ``topk`` -- exact largest inner products
* ``interactions`` -- what filters remove in every order
* ``infilling`` -- texts rearranged for filling in the middle
* ``sharding`` -- shuffled shards with computable places

``jobs`` applies them to the tables of a data folder.
"""
