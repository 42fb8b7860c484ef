"""End-to-end jobs that write to the given folders and report their results.

A failure in one dataset does not block the others, and rerunning an interrupted job produces the
same outputs.
"""
