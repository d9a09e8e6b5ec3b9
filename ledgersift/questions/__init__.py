"""Batch processing of analyst questions: logged model responses, read-only SQL and prepared graph lookups.

This package never calls a language model or a graph server.
"""
