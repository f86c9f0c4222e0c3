"""Operators for preparing text corpora: encoding, filtering, de-duplicating, packing and searching."""
