"""Joins that pick out rows another table lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pending_files(files: DataFrame, ledger: DataFrame, retry_skipped: bool = False) -> DataFrame:
    """Files with no ledger entry (anti join on ``path``).

    With ``retry_skipped`` only ``loaded`` entries count, so files recorded as skipped come back.
    """
    done = ledger.where(F.col("status") == "loaded") if retry_skipped else ledger
    return files.join(done.select("path").distinct(), "path", "left_anti")
