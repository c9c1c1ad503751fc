"""Preparation of text corpora for language-model training: tokenisation, packing, mixing,
deduplication, language, quality and toxicity scores, fingerprints and vector search."""
