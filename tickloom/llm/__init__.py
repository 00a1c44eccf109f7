"""Text preprocessing for language model training: cleaning, deduplication, tokenisation, search and packing.

Nothing else in the library depends on this package. Its operators follow these conventions:

* Null text is treated as an empty string, and each text is always processed in full.
* Operators that add columns preserve the existing ones, overwriting any with the same name.
* Empty input produces an empty result with the usual schema.
"""
