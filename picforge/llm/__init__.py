"""Operators for preparing text corpora: sharding, filters, joins, tokens, packing, search."""
