"""Preparation of language-model training data on Spark.

One module per operation; ``queries`` applies each to a folder of tables.
Nothing else in the library imports this package.

    tokens       byte-level BPE encoding and decoding
    repetition   quality rules on repeated lines and word runs
    boilerplate  lines that recur on many pages of a site
    simhash      near-duplicate groups by fingerprint distance
    packing      best-fit packing of token sequences
    warc         web archives as a Spark data source
    neighbours   exact top-k search over vectors
    url_lists    dated block lists applied to captures
    placement    stable placement of documents on shards
    preferences  prompt and paired completions from rated conversations
"""
