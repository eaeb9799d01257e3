"""Structured Streaming jobs: idempotent link inserts and upserted offer pages.

Both read a table, one file or a folder of part files, as a file stream and
write through ``foreachBatch`` into a keyed sink. A batch only adds files under
its own number; readers pick the winning row of each key, so a crash or a
replayed batch can neither lose a stored row nor count one twice. The stream's
checkpoint records which files were read, so a restart resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skillscope.operators import extract as ex
from skillscope.sources.tables import SCHEMAS, table_location

def file_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder as a stream, with each row's file and position for ordering.

    A table is a folder of part files or one file; file streams watch folders only,
    so a single file is picked out of its parent folder by name.
    """
    location = table_location(data_dir, name)
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(SCHEMAS[name])
    if not files.getFileStatus(place).isDirectory():
        reader, location = reader.option("pathGlobFilter", f"{name}.parquet"), data_dir
    return (
        reader.parquet(location)
        .select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    )


def written(spark: SparkSession, path: str) -> bool:
    """Whether any batch has written to a path yet."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place))


class KeyedSink:
    """A Parquet table that grows batch by batch and is read as one row per key."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, first: list[Column]):
        self.spark, self.path, self.key, self.first = spark, path, key, first
        self.schema = T.StructType([*schema.fields, T.StructField("_batch", T.LongType())])

    def winners(self, rows: DataFrame) -> DataFrame:
        """The first row of each key by the sink's order."""
        place = F.row_number().over(Window.partitionBy(self.key).orderBy(*self.first))
        return rows.withColumn("_place", place).where("_place = 1").drop("_place")

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Store the batch's own winners; a replay stores equal rows again, which changes no answer."""
        rows = batch.withColumn("_batch", F.lit(batch_id).cast("long")).select(*self.schema.fieldNames())
        self.winners(rows).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        """One row per key: the first by the sink's order among all batches."""
        if not written(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.winners(self.spark.read.schema(self.schema).parquet(self.path))


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, then stop; progress lives in ``checkpoint``."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# -- links -------------------------------------------------------------------------------------

def link_stream_dedupe(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Insert streamed links whose id is new; the first arrival of an id wins."""
    links = SCHEMAS["job_links"]
    places = [T.StructField("_file", T.StringType()), T.StructField("_row", T.LongType())]
    order = [F.col("_batch"), F.col("_file"), F.col("_row")]
    sink = KeyedSink(spark, f"{root}/table", T.StructType([*links.fields, *places]), "job_id", order)

    def handle(batch: DataFrame, batch_id: int) -> None:
        sink.add(batch.where(F.col("job_id").isNotNull()), batch_id)

    run_available(file_stream(spark, data_dir, "job_links"), handle, f"{root}/_checkpoint")
    return sink.read().select(*links.fieldNames())


# -- offer pages -------------------------------------------------------------------------------

STREAM_OFFER_COLUMNS = ["job_id", "job_link", "collect_date", "job_title", "job_category", "job_seniority",
                        "salary_low", "salary_high", "salary_details"]


def offer_stream_ingest(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Parse streamed offer pages and upsert one offer per link, the latest good fetch winning.

    Rows may arrive late or twice, in any batch: the latest fetch wins however
    late it comes, so no row has to be dropped for its age. A latest fetch without a
    title takes its offer away, whichever of the two arrives first. Rejected fetches
    are kept per batch, so a replayed batch rewrites its own rejects.
    """
    offers = {field.name: field for field in SCHEMAS["job_offers"].fields}
    fetch = [T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("url", T.StringType()),
             T.StructField("mark", T.LongType()), T.StructField("titled", T.BooleanType())]
    schema = T.StructType([*fetch, *[offers[name] for name in STREAM_OFFER_COLUMNS]])
    sink = KeyedSink(spark, f"{root}/offers", schema, "job_link",
                     [F.col("fetched_at").desc(), F.col("mark"), F.col("url"), F.col("_batch")])

    def handle(batch: DataFrame, batch_id: int) -> None:
        fetches = batch.select("url", "fetched_at", "status", "html").checkpoint()
        ex.page_rejects(fetches).write.mode("overwrite").parquet(f"{root}/rejects/batch={batch_id}")
        parsed = ex.parsed_offer_pages(fetches, untitled=True)
        sink.add(ex.offer_rows(parsed, keep=("fetched_at", "url", "mark", "titled")), batch_id)

    run_available(file_stream(spark, data_dir, "offer_pages"), handle, f"{root}/_checkpoint")
    return sink.read().where("titled").select(*STREAM_OFFER_COLUMNS)
