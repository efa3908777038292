"""Score text lines as they arrive, with a sentiment model that was fitted and saved before."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from coursepulse.ml.sentiment import with_sentiment
from coursepulse.operators.counters import read_ledger, write_batch, writer_id
from coursepulse.streaming.runner import AVAILABLE_NOW, start_batches

SCORE_SCHEMA = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("prediction", T.IntegerType())])


def score_lines(lines: DataFrame, model_path: str, out: str, checkpoint: str, text: str = "value",
                trigger: str | None = AVAILABLE_NOW) -> StreamingQuery:
    """Load the model saved at ``model_path`` and store ``line_id`` and ``prediction`` of every line under ``out``.

    A batch's scores go to a partition of their own that appears whole or not at all, so every
    line is stored once, also when a batch runs again after a failure or a restart.
    """
    model = PipelineModel.load(model_path)
    writer = writer_id(checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(with_sentiment(batch.select("line_id", text), model, text).drop(text), out, writer, batch_id)

    return start_batches(lines, handle, checkpoint, trigger)


def scored_lines(spark: SparkSession, out: str) -> DataFrame:
    """All scores that the job has stored."""
    return read_ledger(spark, out, SCORE_SCHEMA).select(*SCORE_SCHEMA.fieldNames())
