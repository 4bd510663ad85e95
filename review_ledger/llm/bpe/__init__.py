"""Byte-level BPE encoding and decoding. Encoding uses a compiled lexicon of frequent words."""
