"""Cut a plan's lineage with a copy that survives lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from salespanel.session import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared checkpoint folder."""
    context = df.sparkSession.sparkContext
    root = checkpoint_root(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return df.checkpoint()
