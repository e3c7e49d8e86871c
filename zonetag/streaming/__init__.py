"""Streaming jobs whose results are independent of micro-batch boundaries and restarts.

Each job is a class that monitors input directories and keeps its state in a dedicated directory.
``replays`` runs the jobs over the archived feeds.
"""
