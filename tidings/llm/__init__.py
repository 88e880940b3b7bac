"""Preparation of language-model training text: scoring, filtering, de-duplication,
decontamination, chat formatting and tokenisation of large document tables."""
