"""Operators for preparing text corpora: de-duplication, language, toxicity, licences, tokens, packing."""
