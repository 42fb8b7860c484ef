"""Split files of any size into byte ranges that tasks can read in parallel.

Jobs read large files in two passes. The first computes a few statistics per range, and prefix sums over
them give the correct split boundaries and the cumulative state before each range. The second pass reads
exactly those adjusted ranges. Only the statistics are shuffled, never the file contents.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardpress.sources.large_files import chunk_bytes


@dataclass(frozen=True)
class ByteSource:
    """A set of files that support random-access reads.

    ``files`` is a materialized table of each file's ``path`` and ``size``; ``largest`` is an upper bound on size.
    ``fetch`` takes rows with the columns of ``files`` plus ``start`` and ``stop`` offsets. It repartitions them
    and adds each range's bytes as ``content``, clipped to the bounds of the file.
    """

    files: DataFrame
    largest: int
    fetch: Callable[[DataFrame], DataFrame]

    @property
    def has_large_files(self) -> bool:
        """Whether any file may span more than one range."""
        return self.largest > chunk_bytes()

    def ranges(self) -> DataFrame:
        """Split the files at fixed offsets into ``part, start, stop`` ranges. An empty file has one range."""
        size = F.col("size")
        chunk_size = F.lit(chunk_bytes()).cast("long")
        start_offsets = F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)), chunk_size)
        ranges_df = self.files.select(
            "*", F.posexplode(start_offsets).alias("part", "start")
        )
        return ranges_df.withColumn("stop", F.least(F.col("start") + chunk_size, size))

    def by_size(
        self,
        process_small: Callable[[DataFrame], DataFrame],
        process_large: Callable[[ByteSource], DataFrame],
    ) -> DataFrame:
        """Apply ``process_small`` to single-chunk files with their ``content``, and ``process_large`` to the rest.

        Return the union of both results. Most files are small, so this avoids the extra passes for them.
        """
        is_small = F.col("size") <= chunk_bytes()
        small, large = (
            replace(self, files=self.files.filter(condition))
            for condition in (is_small, ~is_small)
        )
        result = process_small(self.fetch(small.ranges()))
        return (
            result.unionByName(process_large(large), allowMissingColumns=True)
            if self.has_large_files
            else result
        )
