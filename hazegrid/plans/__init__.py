"""Runnable jobs: each takes a session and folders, composes operators, and stores or returns the result."""
