"""Prepare training data for language models.

The rest of the library does not depend on this subpackage. It requires the `llm` extra to be installed on executors.
"""
