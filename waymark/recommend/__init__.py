"""Collaborative, content-based and hybrid recommendation of attractions."""
