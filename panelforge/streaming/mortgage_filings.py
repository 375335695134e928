"""Running application and origination counts per year and lender as filings arrive.

Filings land as files; Structured Streaming reads them one file per
micro-batch in arrival order. The aggregation keeps no watermark, so a filing
for an old activity year, however late, still updates its group. Aggregate
state lives in the checkpoint, and each micro-batch writes the groups it
changed (their full current values) to its own folder of the sink; replaying
a batch after a failure overwrites that folder, so a restart neither loses
nor double counts filings. Reading the sink keeps each group's row from the
latest batch.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge import store
from panelforge.functions import codes as C
from panelforge.functions import parse as P
from panelforge.sources.tables import table_path

COUNT_KEYS = ["year", "lender_key"]
COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("lender_key", T.StringType()),
        T.StructField("applications", T.LongType()),
        T.StructField("originations", T.LongType()),
        T.StructField("originated_usd", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def lender_counts(filings: DataFrame) -> DataFrame:
    """Applications, originations and originated dollars per (year, lender key); works on streams and tables."""
    year = C.activity_year("activity_year")
    rows = filings.select(
        year.alias("year"),
        C.lender_key(year, F.trim("lei"), "respondent_id", "agency_code").alias("lender_key"),
        (P.to_int("action_taken") == 1).alias("orig"),
        C.loan_amount_usd(year, "loan_amount").alias("usd"),
    )
    return rows.groupBy(*COUNT_KEYS).agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if("orig").alias("originations"),
        F.coalesce(F.sum(F.when(F.col("orig"), F.col("usd"))), F.lit(0.0)).alias("originated_usd"),
    )


def _write_batch(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{sink}/batch_id={batch_id}"
        )

    return write


# Input of one micro-batch.
BATCH_BYTES = 1 << 30


def run_stream(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str, sink: str) -> None:
    """Process every filing file available under ``source`` (path or glob) and stop."""
    stream = spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(source)
    query = (
        lender_counts(stream)
        .writeStream.outputMode("update")
        .foreachBatch(_write_batch(sink))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Current counts: for each (year, lender key) the row written by the latest batch."""
    if not store.path_exists(spark, sink):
        return spark.createDataFrame([], COUNTS_SCHEMA).drop("batch_id")
    rows = spark.read.schema(COUNTS_SCHEMA).parquet(sink)
    latest = rows.groupBy(*COUNT_KEYS).agg(
        F.max(F.struct("batch_id", "applications", "originations", "originated_usd")).alias("w")
    )
    return latest.select(*COUNT_KEYS, "w.applications", "w.originations", "w.originated_usd")


def stream_mortgage_filings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the mortgage filings under ``sf_dir`` into running per-lender counts and return them."""
    path = table_path(sf_dir, "loan_applications")
    schema = spark.read.parquet(path).schema
    # Progress lies beside the counts it belongs to, so that a new session goes on from both.
    home = store.output_root(spark, sf_dir) + "/running_lender_counts"
    sink = f"{home}/batches"
    run_stream(spark, path + "*", schema, f"{home}/progress", sink)
    return read_counts(spark, sink)
