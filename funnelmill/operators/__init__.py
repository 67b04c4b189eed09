"""Analyses implemented as plain functions that take DataFrames and return a DataFrame.

Most take *events*: rows of ``user_id``, ``session_id``, ``epoch_s`` (Unix time in seconds) and
``event`` (the token). A session is one (user_id, session_id) pair, and its events are ordered by
time, then by token. The others take *rollups*: one row per session with its ``events`` list.
"""
