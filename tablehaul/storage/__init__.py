"""Shared storage utilities: folders, commit journals and scratch space.

Data is committed only once a journal entry references it, so a failed job never exposes partial output.
A run only deletes files that it wrote itself.
"""
