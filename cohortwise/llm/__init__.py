"""Text preprocessing for LLM training: extraction, filtering, deduplication and encoding.

The operators take and return DataFrames. `cohortwise.llm.jobs` applies them to a data folder.
"""
