"""Size thresholds for choosing between a fast path for small inputs and a strategy that scales.

Each is a Spark session config. None of them affects results.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@contextmanager
def configured(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set session configs, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a broadcast lookup table. Larger tables are joined with salted hot keys.
BROADCAST_BYTES = Setting("spark.feedsift.broadcastBytes", 64 * 2**20)

# Maximum number of lexicon entries for an inline, per-row lookup. Larger lexicons are joined word by word.
INLINE_ENTRIES = Setting("spark.feedsift.inlineEntries", 150_000)

# Maximum size of a CSV file parsed by a single task. Larger files are parsed in chunks of `CHUNK_LINES` lines.
WHOLE_FILE_BYTES = Setting("spark.feedsift.wholeFileBytes", 32 * 2**20)
CHUNK_LINES = Setting("spark.feedsift.chunkLines", 4096)

# Comma-delimited segment size below which a compressed CSV's ending is inferred from its size, not its line endings.
SEGMENT_BYTES = Setting("spark.feedsift.stretchBytes", 16 * 2**20)

# Maximum rows per task from a single group (a feed's pages, an account's edges, a top-N list).
BLOCK_ROWS = Setting("spark.feedsift.blockRows", 8192)

# Side length of the square tiles used to generate pairs within a set, so that a large set spans many tasks.
TILE_SIZE = Setting("spark.feedsift.tileSide", 256)
