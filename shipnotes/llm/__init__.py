"""Preparation of text corpora for language-model training, as Spark jobs.

Language identification, token counts, URL rules, source mixing, near-duplicate
detection for texts and embeddings, document fingerprints, sequence packing,
language-model scores and licence scans.
"""
