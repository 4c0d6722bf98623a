"""Operators that prepare text for language-model training.

Each module holds one operator with a general DataFrame interface;
``tidemark.llm.tables`` applies them to whole tables with production settings.
"""
