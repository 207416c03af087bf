"""Intermediate tables in the shared folder, for results that several later steps read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from deedline.session import checkpoint_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write the rows once to the shared checkpoint folder and read them from there.

    A lost executor then repeats none of the work behind them. The table stays in the
    folder for as long as results that read it may be used.
    """
    path = f"{checkpoint_dir(rows.sparkSession)}/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)
