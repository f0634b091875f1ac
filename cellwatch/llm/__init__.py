"""Operators for preparing language-model training data on Spark.

Each module holds one operator and the jobs built on it: multiset fingerprints,
quality rules, a quality classifier, a web archive, language identification,
byte-level BPE, near-duplicate detection, source mixing, URL filtering,
language-model scores, vector codes, benchmark decontamination and a Merkle manifest.  ``corpus_pipeline.py`` at the top of the repository
chains five of them.
"""
