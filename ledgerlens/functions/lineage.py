"""Cutting lineage with reliable checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlens.session import checkpoint_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the reliable checkpoint folder and read it from there.

    The checkpoint is written by a second pass over the frame's last stage
    (earlier stages' shuffle output is reused), and every later use reads the
    written files, so all readers see one materialised copy that survives the
    loss of the executors that computed it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
