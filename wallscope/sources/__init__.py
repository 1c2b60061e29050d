"""Readers and writers for the wall tables and the emoji lexicon."""
