"""Operators for preparing language-model training data: tokens, licences, duplicates, secrets, chat."""
