"""Prepare text for training language models: filter, deduplicate, decontaminate, archive and tokenise it."""
