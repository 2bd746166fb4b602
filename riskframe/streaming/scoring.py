"""Scoring arriving feed lines with a saved default classifier."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.model import score_with_model
from riskframe.schema import ID, LABEL
from riskframe.streaming.feed import start


def start_scoring(stream: DataFrame, model_path: str, table_path: str, checkpoint_dir: str, trigger: str | None = None):
    """Append each line's probability of default and 0/1 prediction to a Parquet table.

    Columns: ``file_name, ID, label, probability, prediction``. A line with a null feature can't be
    scored and is left out. The model is loaded when the stream starts, so a restart takes up a newer
    one. Like every table of the file sink, this one holds each line once, however often the stream
    is restarted.
    """
    scored = score_with_model(stream, PipelineModel.load(model_path))
    rows = scored.select("file_name", ID, F.col(LABEL).alias("label"), "probability", "prediction")
    writer = rows.writeStream.format("parquet").option("path", table_path).outputMode("append")
    return start(stream.sparkSession, writer, checkpoint_dir, trigger)
