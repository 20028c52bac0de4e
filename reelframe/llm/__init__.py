"""Operators for building language-model training corpora from documents and web pages."""
