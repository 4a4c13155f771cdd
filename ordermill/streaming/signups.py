"""Turning the raw sign-up feed into new customers, as a restartable stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.text import stripped
from ordermill.operators.joins import skew_join
from ordermill.operators.keys import assign_ids
from ordermill.operators.signups import conform_signups
from ordermill.schema import CUSTOMER_FEED, CUSTOMERS, SCHEMAS
from ordermill.sources import fs
from ordermill.sources.tables import table_path

ARRIVALS = "arrivals"
REJECTED = "rejected"
ORIGIN = "origin"
CUSTOMER_COLUMNS = ["id", "name", "email", "city", "country", "created_at"]


def screen_signups(feed: DataFrame, known_emails: DataFrame, start_after: int) -> tuple[DataFrame, DataFrame]:
    """Split distinct sign-ups into accepted customers and rejects.

    Name, email and city lose surrounding white space. A sign-up is rejected when one of them is
    null or empty, when created_at is not an accepted instant, when its email is
    already known, or when a lower seq that passed the other checks holds the
    same email. Accepted rows get ids start_after + k in seq order.
    """
    conformed = conform_signups(feed).select(
        "seq", *[stripped(F.col(c)).alias(c) for c in ("name", "email", "city")], "country", "created_at")
    missing = F.greatest(*[F.coalesce(F.col(c), F.lit("")) == "" for c in ["name", "email", "city"]])
    reason = (F.when(missing, F.lit("missing_field"))
              .when(F.col("created_at").isNull(), F.lit("bad_created_at")))
    assessed = conformed.withColumn("reason", reason)
    valid = assessed.where(F.col("reason").isNull())
    taken = (known_emails.where(F.col("email").isNotNull()).select("email").distinct()
             .withColumn("_taken", F.lit(True)))
    valid = (skew_join(valid, taken, "email", "left")
             .withColumn("reason", F.when(F.col("_taken"), F.lit("email_taken"))).drop("_taken"))
    first_seq = (valid.where(F.col("reason").isNull()).groupBy("email")
                 .agg(F.min("seq").alias("_first")))
    valid = (skew_join(valid, first_seq, "email", "left")
             .withColumn("reason", F.coalesce(F.col("reason"),
                                              F.when(F.col("seq") != F.col("_first"), F.lit("email_repeated"))))
             .drop("_first"))
    accepted = valid.where(F.col("reason").isNull()).drop("reason")
    rejected = assessed.where(F.col("reason").isNotNull()).unionByName(valid.where(F.col("reason").isNotNull()))
    accepted = assign_ids(accepted, ["seq"], "id", start_after)
    return accepted.select("seq", *CUSTOMER_COLUMNS), rejected


def ingest(spark: SparkSession, feed_source: str, customers: DataFrame, target: str, checkpoint: str,
           files_per_batch: int | None = None) -> DataFrame:
    """Take in every sign-up that has arrived and return all new customers.

    The stream only stores arrivals, each once whatever the restarts. Then all sign-ups so
    far are screened and numbered together, so ids follow seq however the feed was split
    and ordered. ``target`` then holds a customer table that other jobs can read, made of
    the ``customers`` of the first run and the accepted sign-ups, and ``rejected``, the others
    with a reason. Both are replaced as a whole when more has arrived. Ids are final once no
    lower seq is to come.
    """
    reader = spark.readStream.schema(SCHEMAS[CUSTOMER_FEED])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    (reader.parquet(feed_source).writeStream.format("parquet").option("path", f"{target}/{ARRIVALS}")
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    table = table_path(target, CUSTOMERS)
    earlier, signed_up = f"{table}/{ORIGIN}=earlier", f"{table}/{ORIGIN}=signup"
    # The log of stored arrivals has an entry for each delivery; one that is screened leaves a mark.
    deliveries = [int(n.split(".")[0]) for n in fs.list_names(spark, f"{target}/{ARRIVALS}/_spark_metadata") if n[0].isdigit()]
    screened = f"{target}/screened/delivery-{max(deliveries, default=-1)}"
    if fs.exists(spark, screened):
        return spark.read.schema(SCHEMAS[CUSTOMERS]).parquet(signed_up)

    feed = spark.read.schema(SCHEMAS[CUSTOMER_FEED]).parquet(f"{target}/{ARRIVALS}").dropDuplicates(["seq"])
    if not fs.exists(spark, f"{earlier}/_SUCCESS"):
        customers.select(*CUSTOMER_COLUMNS).write.mode("overwrite").parquet(earlier)
    known = spark.read.schema(SCHEMAS[CUSTOMERS]).parquet(earlier)
    accepted, rejected = screen_signups(feed, known.select("email"), int(known.agg(F.max("id")).first()[0] or 0))
    accepted.select(*CUSTOMER_COLUMNS).write.mode("overwrite").parquet(signed_up)
    rejected.write.mode("overwrite").parquet(f"{target}/{REJECTED}")
    fs.write_text(spark, screened, "")
    return spark.read.schema(SCHEMAS[CUSTOMERS]).parquet(signed_up)


def merge_stream(spark: SparkSession, source: str, schema, target: str, checkpoint: str,
                 key: str = "id", files_per_batch: int | None = None) -> None:
    """Merge every arriving batch into the table folder ``target`` on ``key``."""
    from ordermill.sources.loading import merge_into

    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (reader.parquet(source).writeStream
             .foreachBatch(lambda batch, batch_id: merge_into(spark, batch, target, key))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
