"""Preparation of text corpora for language-model training: filters,
duplicate removal, mixing and sharding, each a Spark job over whole tables."""
