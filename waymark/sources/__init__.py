"""Readers and writers: raw tables, workbook inboxes, saved outputs and scratch tables."""
