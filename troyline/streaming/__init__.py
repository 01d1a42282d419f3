"""Structured Streaming jobs.

Each ``run_*`` function processes all available data, stops, and returns its stored result. When called again with
the same storage root, it resumes from its checkpoint. Revisions are applied however late they arrive, so there are
no watermarks. State that must be retained indefinitely is therefore kept in tables rather than in the state store.
"""
