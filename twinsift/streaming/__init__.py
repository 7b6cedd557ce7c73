"""Structured Streaming jobs that read files from landing directories.

Each job processes all available files and returns. Run it again, manually or from a scheduler, to
resume from its checkpoint. Micro-batches are idempotent, so replaying one after a failure is safe.
"""
