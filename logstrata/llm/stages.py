"""Resumable corpus pipelines with a durable checkpoint after each stage.

Each stage writes to a new directory, then commits a checkpoint file pointing to it. Uncommitted output is ignored::

    ROOT/quality_rules-4f1c.../part-....parquet
    ROOT/01-quality_rules.json
"""

import json
from collections.abc import Callable, Sequence
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from logstrata.llm.corpus import load
from logstrata.sources.files import Folder, OwnedFolder
from logstrata.sources.tables import input_path

# Takes the Spark session, the previous stage's output and the corpus directory.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class StageCheckpoint(NamedTuple):
    """Metadata for a completed stage: output ``folder`` relative to the root, row count, size and input fingerprint."""

    stage: str
    folder: str
    rows: int
    stored_bytes: int
    made_from: str


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], data_dir: str, root: str
) -> list[StageCheckpoint]:
    """Run named stages in order on the ``documents`` table, skipping those already checkpointed in ``root``.

    Raises ``ValueError`` if a checkpoint's input differs in file names, total size or upstream stages. Changes to a
    stage's code are not detected and require a new stage name or root. Files from previous runs are never modified.
    """
    checkpoints, folder = [], Folder(spark, root)
    docs = load(spark, data_dir, "documents")
    input_metadata = [
        *sorted(docs.inputFiles()),
        Folder(spark, input_path(data_dir, "documents")).size(),
    ]
    input_fingerprint = sha256(json.dumps(input_metadata).encode()).hexdigest()
    for stage_number, (name, stage) in enumerate(stages, 1):
        file_name = f"{stage_number:02d}-{name}.json"
        if not folder.has(file_name):
            new_checkpoint = _write_stage(
                stage(spark, docs, data_dir), root, name, input_fingerprint
            )
            folder.publish_text(file_name, json.dumps(new_checkpoint._asdict()))
        checkpoint = StageCheckpoint(**json.loads(folder.read_text(file_name)))
        if checkpoint.made_from != input_fingerprint:
            raise ValueError(f"stage {name} in {root} was made from other input")
        checkpoints.append(checkpoint)
        docs = read_stage(spark, root, checkpoint)
        input_fingerprint = checkpoint.folder
    return checkpoints


def read_stage(
    spark: SparkSession, root: str, checkpoint: StageCheckpoint
) -> DataFrame:
    """Read the output of a completed stage."""
    return spark.read.parquet(f"{root}/{checkpoint.folder}")


def _write_stage(
    df: DataFrame, root: str, name: str, input_fingerprint: str
) -> StageCheckpoint:
    target = OwnedFolder(df.sparkSession, root, name)
    try:
        df.write.parquet(target.path)
    except Exception:
        target.remove()
        raise
    return StageCheckpoint(
        name,
        target.name,
        df.sparkSession.read.parquet(target.path).count(),
        target.size(),
        input_fingerprint,
    )
