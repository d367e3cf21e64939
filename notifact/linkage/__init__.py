"""Record linkage: match spelling variants of place names and records that refer to the same case."""
