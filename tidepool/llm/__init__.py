"""Operators for preparing language-model training text: scans, scores, fingerprints,
near-duplicate removal, source mixing and tokenization over tables of documents."""
