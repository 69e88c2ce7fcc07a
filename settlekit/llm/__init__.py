"""Preparation of text corpora: filters, copies, leakage, packing, shards and token files as Spark jobs."""
