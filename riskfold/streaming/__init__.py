"""Incremental jobs on file streams: ``lateness``, ``bureau`` and ``scoring``; ``changes`` holds their sink tables."""
