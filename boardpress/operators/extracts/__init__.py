"""Read, merge and validate CSV extracts.

``files`` holds a data folder as ``path, content`` rows. ``sources`` holds each board's ordered
file list as ``dataset, file_ord, path`` rows, called entries. Each file is decoded and summarised
once, in the scan stage, regardless of how many boards reference it. Only the summaries are
shuffled, unless the output itself is line-level.
"""
