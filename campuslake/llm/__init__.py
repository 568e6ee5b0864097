"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes DataFrames and returns a DataFrame:

* ``token_counts``       tokens per text, by a given tokenizer file
* ``near_duplicates``    groups of texts whose word n-grams overlap strongly
* ``vector_search``      exact best matches by integer inner product
* ``sharding``           balanced shards that keep equal texts together
* ``quality_model``      learned quality scores
* ``sequence_packing``   documents packed into training sequences
* ``source_mixing``      source shares that follow target weights
* ``quality_rules``      rule-based text filters
* ``chat_format``        conversations rendered through a template
* ``url_rules``          URL filters, listed and learned
* ``periodic_runs``      stretches that repeat with a period, and texts without them
* ``fingerprints``       groups of texts with nearly equal SimHash fingerprints
* ``phrases``            phrases that occur together more than their parts suggest

``jobs`` runs each of them on stored tables.  Nothing outside this folder
imports it.
"""
