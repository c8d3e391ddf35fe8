"""The run's JSON dump: accepted flat profiles, non-ASCII text unescaped.

Written as JSON Lines (one object per line) so every task writes its own
part file; the folder replaces the previous dump. The dump reader accepts
both JSON Lines and the single indented array of older dumps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_dump(profiles: DataFrame, folder: str) -> None:
    """Replace the dump at ``folder`` with ``profiles`` (null fields kept)."""
    profiles.write.mode("overwrite").option("ignoreNullFields", "false").json(folder)
