"""Reports for planners and team leads over the loaded contacts and both document feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contactlake.functions import clean_text
from contactlake.functions.numbers import lenient_double
from contactlake.jobs import analyses, evaluations
from contactlake.operators.concurrency import concurrency
from contactlake.session import read_table

_CUSTOMER_SENTIMENT = "$.Sentiment.OverallSentiment.CUSTOMER"


def queue_intervals(spark: SparkSession, root: str, interval: str = "30 minutes") -> DataFrame:
    """Contacts queued and answered and their waits, per queue and interval of the enqueue time.

    A contact loaded several times counts once per interval, with its longest
    wait.  Contacts are reduced first, so a busy queue is spread over many tasks.
    """
    queued = read_table(spark, root, "contact_table").filter(F.col("queue_enqueue_timestamp").isNotNull()).select(
        clean_text(F.col("queue_name")).alias("queue_name"),
        F.window("queue_enqueue_timestamp", interval)["start"].alias("interval_start"),
        "contact_id", "queue_duration", F.col("agent_connected_to_agent_timestamp").isNotNull().alias("answered"))
    contacts = queued.groupBy("queue_name", "interval_start", "contact_id").agg(
        F.max("queue_duration").alias("wait"), F.max("answered").alias("answered"))
    return contacts.groupBy("queue_name", "interval_start").agg(
        F.count("contact_id").alias("contacts_queued"), F.count_if("answered").alias("contacts_answered"),
        F.avg("wait").alias("mean_wait_seconds"), F.max("wait").alias("longest_wait_seconds"))


def agent_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Contacts, talk time, customer sentiment and quality scores of every agent.

    A contact counts once for each agent who handled it, with its longest
    interaction.  Agents known only from evaluations are listed too.
    """
    agent = clean_text(F.substring_index("agent_arn", "/", -1))
    handled = (read_table(spark, root, "contact_table").select(
        agent.alias("agent_id"), "contact_id", "agent_interaction_duration").filter("agent_id IS NOT NULL")
        .groupBy("agent_id", "contact_id").agg(F.max("agent_interaction_duration").alias("seconds")))
    sentiment = lenient_double(F.get_json_object("conversationcharacteristics", _CUSTOMER_SENTIMENT))
    analysed = analyses.latest_analyses(spark, root).select(
        "contact_id", sentiment.alias("sentiment"), F.lit(True).alias("analysed"))
    contacts = handled.join(analysed, "contact_id", "left").groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("contacts_handled"), F.avg("seconds").alias("mean_interaction_seconds"),
        F.count("analysed").alias("analysed_contacts"), F.avg("sentiment").alias("mean_customer_sentiment"))
    scores = evaluations.latest_evaluations(spark, root).filter("agent_id IS NOT NULL").groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("evaluations"), F.avg("evaluation_score_percentage").alias("mean_evaluation_score"))
    return contacts.join(scores, "agent_id", "full").select(
        "agent_id", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) if name in _COUNTS else name
                      for name in contacts.columns[1:] + scores.columns[1:]])


def concurrent_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Contacts in progress per channel and half-hour, for planning lines and licences.

    A contact loaded several times has one span, from its first start to its last end.
    """
    spans = (read_table(spark, root, "contact_table")
             .filter("initiation_timestamp IS NOT NULL AND disconnect_timestamp IS NOT NULL")
             .groupBy(clean_text(F.col("channel")).alias("channel"), "contact_id")
             .agg(F.min("initiation_timestamp").alias("start"), F.max("disconnect_timestamp").alias("end"))
             .filter("start < end"))
    return concurrency(spans, "channel", "start", "end").select(
        "channel", "interval_start", F.col("total").alias("contacts_in_progress"), F.col("peak").alias("peak_contacts"),
        F.col("seconds").alias("contact_seconds"))


def category_trends(spark: SparkSession, root: str) -> DataFrame:
    """What customers contact the centre about: matched categories per day, their share and the customers' sentiment."""
    matched = F.try_variant_get(F.try_parse_json("categories"), "$.MatchedCategories", "array<variant>")
    texts = F.transform(F.filter(matched, lambda item: F.schema_of_variant(item) == "STRING"),
                        lambda item: clean_text(F.try_variant_get(item, "$", "string")))
    named = F.array_distinct(F.array_compact(F.coalesce(texts, F.array().cast("array<string>"))))
    mood = F.try_parse_json("conversationcharacteristics")
    number = F.schema_of_variant(F.try_variant_get(mood, _CUSTOMER_SENTIMENT, "variant")).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)")
    analysed = analyses.latest_analyses(spark, root).select(
        F.concat_ws("-", "year", "month", "day").alias("analysis_date"), named.alias("named"),
        F.when(number, F.try_variant_get(mood, _CUSTOMER_SENTIMENT, "double")).alias("sentiment"))
    # The NULL category stands for the contact itself, so one pass gives both counts.
    counted = (analysed.select("analysis_date", "sentiment", F.explode(F.array_append("named", F.lit(None).cast("string"))).alias("category"))
               .groupBy("analysis_date", "category").agg(F.count(F.lit(1)).alias("contacts"), F.avg("sentiment").alias("mean_customer_sentiment")))
    everyone = F.max(F.when(F.col("category").isNull(), F.col("contacts"))).over(Window.partitionBy("analysis_date"))
    return (counted.withColumn("contact_share", F.col("contacts") / everyone).filter("category IS NOT NULL")
            .select("analysis_date", "category", "contacts", "contact_share", "mean_customer_sentiment"))


_COUNTS = ("contacts_handled", "analysed_contacts", "evaluations")

# DuckDB statement of queue_intervals.
QUEUE_INTERVALS_SQL = """
SELECT queue_name, interval_start, count(*) AS contacts_queued, count(*) FILTER (WHERE answered) AS contacts_answered,
       avg(wait) AS mean_wait_seconds, max(wait) AS longest_wait_seconds
FROM (SELECT nullif(trim(queue_name, ' '), '') AS queue_name,
             time_bucket(INTERVAL 30 MINUTE, queue_enqueue_timestamp, TIMESTAMP '1970-01-01') AS interval_start,
             contact_id, bool_or(agent_connected_to_agent_timestamp IS NOT NULL) AS answered, max(queue_duration) AS wait
      FROM contact_table WHERE queue_enqueue_timestamp IS NOT NULL GROUP BY ALL) AS contacts
GROUP BY ALL
"""

# DuckDB statement of agent_scorecard.
AGENT_SCORECARD_SQL = f"""
WITH analysed AS (
  SELECT contact_id, try_cast(json_extract_string(conversationcharacteristics, '{_CUSTOMER_SENTIMENT}') AS DOUBLE) AS sentiment
  FROM ({analyses.LATEST_ANALYSES_SQL}) AS latest),
handled AS (
  SELECT nullif(trim(split_part(agent_arn, '/', -1), ' '), '') AS agent_id, contact_id, max(agent_interaction_duration) AS seconds
  FROM contact_table GROUP BY ALL),
contacts AS (
  SELECT agent_id, count(*) AS contacts_handled, avg(seconds) AS mean_interaction_seconds,
         count(analysed.contact_id) AS analysed_contacts, avg(sentiment) AS mean_customer_sentiment
  FROM handled LEFT JOIN analysed USING (contact_id) WHERE agent_id IS NOT NULL GROUP BY agent_id),
scores AS (
  SELECT agent_id, count(*) AS evaluations, avg(evaluation_score_percentage) AS mean_evaluation_score
  FROM ({evaluations.LATEST_EVALUATIONS_SQL}) AS latest WHERE agent_id IS NOT NULL GROUP BY agent_id)
SELECT agent_id, coalesce(contacts_handled, 0) AS contacts_handled, mean_interaction_seconds,
       coalesce(analysed_contacts, 0) AS analysed_contacts, mean_customer_sentiment,
       coalesce(evaluations, 0) AS evaluations, mean_evaluation_score
FROM contacts FULL JOIN scores USING (agent_id)
"""
