"""Streaming export and import jobs.

Each job takes a streaming DataFrame and a checkpoint folder and returns the running query. By default,
it processes all available data and stops. Restarting with the same checkpoint resumes where it left off.
"""
