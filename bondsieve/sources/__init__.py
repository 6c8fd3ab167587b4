"""Readers for report tables and for the text files in which reports are delivered."""
