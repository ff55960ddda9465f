"""Streaming request scoring with exactly-once answers.

Requests are de-duplicated by id with Structured Streaming's state store
(``dropDuplicates`` without a watermark, so a redelivered copy is dropped
however late it comes), then each micro-batch is validated and written once,
and from there cleaned and scored with a model loaded once when the query starts.  A batch's
answers and rejects are appended under a new batch-tag partition and the
tag is then committed in a journal; readers see committed batches only,
and a batch replayed after a restart is skipped once committed, so no
answer is repeated or lost.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from autolot.operators import requests
from autolot.plans.scoring import score_raw_listings, scoring_model
from autolot.sources.files import append_partitions, read_table, stream_source_path, table_path, write_table
from autolot.workspace import Journal, attempt_dir, new_run_dir

ANSWER_SCHEMA = StructType([StructField("request_id", LongType()), StructField("prediction", DoubleType()),
                            StructField("price_text", StringType())])


#: Ids of answered requests are kept on disk, so that they don't fill the executors' memory.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _committed(spark: SparkSession, root: str) -> dict:
    return (Journal(spark, f"{root}/_commits").latest() or {}).get("batches", {})


def score_stream(spark: SparkSession, source: DataFrame, model: PipelineModel, root: str,
                 key: str = "request_id", trigger: dict | None = None):
    """Start scoring a streaming DataFrame of (request_id, ..., body) rows; returns the query.

    Each request id is answered once, however late a copy of it comes.  The ids are kept
    in a state store on disk, unless the session names another store.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        done = _committed(spark, root)
        if str(batch_id) in done:
            return
        # Each action on a batch looks its ids up in the state store again, so the batch is read once.
        checked = attempt_dir(f"{root}/checked")
        write_table(requests.checked_requests(batch, key), checked)
        valid, rejected = requests.valid_and_rejected(read_table(spark, checked), key)
        tag = f"{batch_id}-{uuid.uuid4().hex}"
        append_partitions(rejected.withColumn("_batch", F.lit(tag)), f"{root}/quarantine", ("_batch",))
        scored = score_raw_listings(model, valid, key).withColumn("_batch", F.lit(tag))
        append_partitions(scored, f"{root}/answers", ("_batch",))
        Journal(spark, f"{root}/_commits").append({"batches": {**done, str(batch_id): tag}})

    trigger = trigger or {"availableNow": True}
    chosen = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, chosen or ON_DISK)
    try:  # the query keeps the settings that it starts with
        return (source.dropDuplicates([key]).writeStream.foreachBatch(apply)
                .option("checkpointLocation", f"{root}/_checkpoint")
                .trigger(**trigger).start())
    finally:
        if chosen is None:
            spark.conf.unset(STATE_STORE)


def answers(spark: SparkSession, root: str, key: str = "request_id") -> DataFrame:
    """All answers of committed batches."""
    tags = list(_committed(spark, root).values())
    if not tags:
        return spark.createDataFrame([], ANSWER_SCHEMA)
    return spark.read.parquet(f"{root}/answers").filter(F.col("_batch").isin(tags)).select(
        key, "prediction", "price_text")


def _kept_model(spark: SparkSession, data_dir: str, root: str, model_ref: str | None) -> PipelineModel:
    """The model that earlier runs in ``root`` answered with; the first run chooses and saves it."""
    journal = Journal(spark, f"{root}/_model")
    saved = journal.latest()
    if saved:
        return PipelineModel.load(saved["path"])
    model, path = scoring_model(spark, data_dir, f"{root}/training", model_ref), attempt_dir(f"{root}/model")
    model.write().save(path)
    journal.append({"path": path})
    return model


def score_requests_stream(spark: SparkSession, data_dir: str, model_ref: str | None = None,
                          max_files_per_trigger: int = 1, root: str | None = None) -> DataFrame:
    """Price the stored requests as a stream; ``model_ref`` as in ``score_requests_batch``.

    With a ``root`` that an earlier call used, only new requests are answered, with the
    same model; the answers of all calls are returned.
    """
    root = root or new_run_dir(spark, "request_stream")
    model = _kept_model(spark, data_dir, root, model_ref)
    path = table_path(data_dir, "price_requests")
    schema = spark.read.parquet(path).schema
    source = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger) \
        .parquet(stream_source_path(spark, path))
    score_stream(spark, source, model, root).awaitTermination()
    return answers(spark, root)
