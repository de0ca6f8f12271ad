"""Readers and writers: declared table schemas, batches, ledgers, CSV layouts, seen sets and the model store."""
