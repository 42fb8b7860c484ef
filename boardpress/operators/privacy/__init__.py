"""PII detection for public boards, which should contain only aggregates.

Scans cover every line of every file. Files are prefiltered on their full text, and only the few
that contain a match are split into lines.
"""
