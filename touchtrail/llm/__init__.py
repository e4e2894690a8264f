"""Operators that turn a raw text corpus into training data. No other library code depends on them.

=================  ==========================================================================
``sharding``       balanced sharding using sampled range boundaries
``neighbours``     approximate nearest neighbour search using projections and a kd-tree
``warc``           WARC writing and reading, including segmented and chunked records
``licenses``       license notice detection using marked-up templates
``packing``        token sequence packing using best-fit vector bin packing
``secret_scan``    secret scanning of versioned texts, once per distinct content and rule
``exact_dedup``    exact deduplication that shuffles only candidate duplicates
``mixing``         sampling rates that meet target weights under soft domain assignments
``toxicity``       toxicity scoring using a factorization machine
``simhash``        near-duplicate detection using a grid join on fingerprints
``queries``        queries that apply each operator to the tables in a data directory
=================  ==========================================================================

All operators process the full text and treat null text as empty. Output columns replace input
columns of the same name, and no other column name is reserved.
"""
