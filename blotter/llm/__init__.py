"""Preparing text for language-model training: quality rules, near-duplicate removal, benchmark
decontamination, source mixing, token files, chat formatting, quality and toxicity scores, periodic
runs, shared beginnings of conversations, and scans for personal data, licences and secrets.

Every operator takes a DataFrame of documents (or chat turns) with named columns and returns a
DataFrame. Further columns may have any names.
"""
