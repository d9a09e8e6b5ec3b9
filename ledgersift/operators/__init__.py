"""Generic, storage-agnostic DataFrame operators."""
