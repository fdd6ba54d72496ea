"""Preparing text corpora for language-model training.

Quality rules, near-duplicate removal, benchmark decontamination, source
mixing, sharding, token output, language identification, secret scanning,
URL filtering, line deduplication, joins on shared word n-grams, conversation
repair and token alignment. Each module holds one operator with a
general interface over DataFrames, and the job that applies it to a data
folder.
"""
