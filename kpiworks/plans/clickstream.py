"""Clickstream enrichment and the traffic reports read from the enriched table.

Each raw ``clicks`` record is a UTF-8 JSON object of text fields. Enrichment adds a device
label (``is_mobile``) and a traffic-source category. A record that cannot be decoded, or that
sends ``browser`` or ``traffic_source`` as JSON null, is a failed record: it is kept unchanged
in a dead-letter output instead of stopping the batch. One ``select`` does all of it, so the
same transform serves batch frames and streaming micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiworks.functions.labels import is_mobile, traffic_category
from kpiworks.functions.records import field, named, with_payload
from kpiworks.operators.relational import top_k
from kpiworks.sources.tables import read_table

# Text fields of a click event, in the order of the delivered CSV line (is_mobile and the
# traffic category are inserted after browser and traffic_source).
CLICK_FIELDS = ["id", "user_id", "session_id", "ip_address", "city", "state", "browser",
                "traffic_source", "uri", "event_type"]
CSV_ORDER = ["id", "user_id", "session_id", "ip_address", "city", "state", "browser",
             "is_mobile", "traffic_source", "traffic_source_category", "uri", "event_type"]

OK, FAILED = "Ok", "ProcessingFailed"


def click_records(records: DataFrame) -> DataFrame:
    return records.where(F.col("stream") == "clicks")


def decode_clicks(records: DataFrame, *kept: str) -> DataFrame:
    """Decoded click records: ``ok`` flag, the text fields and the two labels, after ``kept`` record columns.

    Absent and JSON-null fields become ''; the record fails when its payload is not a JSON
    object or browser/traffic_source are present as JSON null.
    """
    decoded = with_payload(records, CLICK_FIELDS)
    obj, keys = F.col("_obj"), F.col("_keys")
    null_label = ((named(keys, "browser") & field(obj, "browser").isNull())
                  | (named(keys, "traffic_source") & field(obj, "traffic_source").isNull()))
    ok = obj.isNotNull() & ~F.coalesce(null_label, F.lit(False))
    texts = {f: F.coalesce(field(obj, f), F.lit("")) for f in CLICK_FIELDS}
    return decoded.select(
        *[c for c in kept if c != "seq"], "seq", "data", ok.alias("ok"),
        *[texts[f].alias(f"{f}_text") for f in CLICK_FIELDS],
        is_mobile(texts["browser"]).alias("is_mobile"),
        traffic_category(texts["traffic_source"]).alias("traffic_source_category"),
    )


def _typed(decoded: DataFrame, *kept: str) -> DataFrame:
    cols = [F.col(c) for c in kept]
    for f in CSV_ORDER:
        if f in ("id", "user_id"):
            cols.append(F.col(f"{f}_text").try_cast("bigint").alias(f))
        elif f in ("is_mobile", "traffic_source_category"):
            cols.append(F.col(f))
        else:
            cols.append(F.col(f"{f}_text").alias(f))
    return decoded.where("ok").select(*cols)


def typed_click_records(records: DataFrame, *kept: str) -> DataFrame:
    """The rows of ``enrich_clickstream`` after the record columns ``kept``."""
    return _typed(decode_clicks(click_records(records), *kept), *kept)


def enrich_clickstream(records: DataFrame) -> DataFrame:
    """Typed, enriched rows of the good click records (repeated deliveries stay repeated)."""
    return _typed(decode_clicks(click_records(records)))


def _quoted(c: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))


def click_record_envelopes(records: DataFrame) -> DataFrame:
    """Per click record: ``Ok`` with one quoted CSV line, or ``ProcessingFailed`` with the
    original bytes."""
    d = decode_clicks(click_records(records))
    line_fields = [F.col(f"{f}_text") if f not in ("is_mobile", "traffic_source_category")
                   else F.col(f) for f in CSV_ORDER]
    line = F.concat(F.concat_ws(",", *[_quoted(c) for c in line_fields]), F.lit("\n"))
    return d.select("seq",
                    F.when(F.col("ok"), F.lit(OK)).otherwise(F.lit(FAILED)).alias("result"),
                    F.when(F.col("ok"), F.encode(line, "UTF-8")).otherwise(F.col("data"))
                    .alias("data"))


def failed_click_records(records: DataFrame) -> DataFrame:
    """Dead letters: the failed click records exactly as received."""
    return decode_clicks(click_records(records)).where(~F.col("ok")).select("seq", "data")


# ---------------------------------------------------------------------------- reports

def recent_click_events(clicks: DataFrame, n: int = 10) -> DataFrame:
    rest = [F.col(c).asc() for c in CSV_ORDER if c != "id"]
    return top_k(clicks.where(F.col("id").isNotNull()), [F.col("id").desc(), *rest], n)


def traffic_breakdown(clicks: DataFrame) -> DataFrame:
    return (clicks.groupBy("traffic_source_category")
            .agg(F.count(F.lit(1)).alias("total_events"),
                 F.count_if(F.col("is_mobile") == "Yes").alias("mobile_events"))
            .orderBy(F.col("total_events").desc(), F.col("traffic_source_category").asc()))


def device_segments(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy("is_mobile").agg(F.count(F.lit(1)).alias("event_count"))


def traffic_attribution(clicks: DataFrame) -> DataFrame:
    return (clicks.groupBy("traffic_source_category")
            .agg(F.count_distinct("user_id").alias("unique_users")))


def page_event_counts(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy("uri", "event_type").agg(F.count(F.lit(1)).alias("event_count"))


def purchase_funnel(records: DataFrame, steps: tuple[str, ...] = ("product", "cart", "purchase")) -> DataFrame:
    """Per traffic category and step: the users who reached it, and their share of the first step's.

    A user reaches the first step with their first event of that type, each further one with their
    first event of its type after the step before, and belongs to the category of the event that
    reached the first step. Events without a user are left out; events equal in all columns count
    once, at the earliest. Each step is one aggregation per user, so no user's events are gathered.
    """
    events = (_typed(decode_clicks(click_records(records)), "seq")
              .where(F.col("user_id").isNotNull() & F.col("event_type").isin(*steps))
              .groupBy(*CSV_ORDER).agg(F.min("seq").alias("seq")))
    reached = (events.where(F.col("event_type") == steps[0]).groupBy("user_id")
               .agg(F.min_by("traffic_source_category", "seq").alias("traffic_source_category"),
                    F.min("seq").alias("at_1")))
    for n, step in enumerate(steps[1:], 2):
        later = (events.where(F.col("event_type") == step).select("user_id", "seq")
                 .join(reached.select("user_id", f"at_{n - 1}"), "user_id")
                 .where(F.col("seq") > F.col(f"at_{n - 1}"))
                 .groupBy("user_id").agg(F.min("seq").alias(f"at_{n}")))
        reached = reached.join(later, "user_id", "left")
    counts = reached.groupBy("traffic_source_category").agg(
        *[F.count(f"at_{n}").alias(f"users_{n}") for n in range(1, len(steps) + 1)])
    rows = F.array(*[F.struct(F.lit(n).alias("step"), F.lit(step).alias("event_type"),
                              F.col(f"users_{n}").alias("users"),
                              (F.col(f"users_{n}") / F.col("users_1")).alias("conversion"))
                     for n, step in enumerate(steps, 1)])
    return counts.select("traffic_source_category", F.inline(rows))


def purchase_funnel_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_funnel(read_table(spark, data_dir, "stream_records"))


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_clickstream(read_table(spark, data_dir, "stream_records"))


def enrich_clickstream_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clicks(spark, data_dir)


def click_record_envelopes_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return click_record_envelopes(read_table(spark, data_dir, "stream_records"))


def recent_click_events_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return recent_click_events(_clicks(spark, data_dir))


def traffic_breakdown_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_breakdown(_clicks(spark, data_dir))


def device_segments_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_segments(_clicks(spark, data_dir))


def traffic_attribution_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_attribution(_clicks(spark, data_dir))


def page_event_counts_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_event_counts(_clicks(spark, data_dir))


_ENRICHED_CLICKS = """
WITH r AS (
  SELECT seq, try(decode(data)) AS t FROM stream_records WHERE stream = 'clicks'
), v AS (
  SELECT seq, t FROM r
  WHERE t IS NOT NULL AND json_valid(t) AND json_type(t::JSON) = 'OBJECT'
    AND NOT (json_exists(t, '$.browser') AND json_extract(t, '$.browser')::VARCHAR = 'null')
    AND NOT (json_exists(t, '$.traffic_source')
             AND json_extract(t, '$.traffic_source')::VARCHAR = 'null')
), f AS (
  SELECT seq,
    COALESCE(json_extract_string(t, '$.id'), '') AS id_t,
    COALESCE(json_extract_string(t, '$.user_id'), '') AS user_id_t,
    COALESCE(json_extract_string(t, '$.session_id'), '') AS session_id,
    COALESCE(json_extract_string(t, '$.ip_address'), '') AS ip_address,
    COALESCE(json_extract_string(t, '$.city'), '') AS city,
    COALESCE(json_extract_string(t, '$.state'), '') AS state,
    COALESCE(json_extract_string(t, '$.browser'), '') AS browser,
    COALESCE(json_extract_string(t, '$.traffic_source'), '') AS traffic_source,
    COALESCE(json_extract_string(t, '$.uri'), '') AS uri,
    COALESCE(json_extract_string(t, '$.event_type'), '') AS event_type
  FROM v
), e AS (
  SELECT TRY_CAST(trim(id_t) AS BIGINT) AS id, TRY_CAST(trim(user_id_t) AS BIGINT) AS user_id,
    session_id, ip_address, city, state, browser,
    CASE WHEN browser LIKE '%Mobile%' OR browser LIKE '%iPhone%' OR browser LIKE '%Android%'
              OR browser LIKE '%iPad%' THEN 'Yes' ELSE 'No' END AS is_mobile,
    traffic_source,
    CASE WHEN traffic_source LIKE '%Google%' OR traffic_source LIKE '%Bing%' THEN 'Search Engine'
         WHEN traffic_source LIKE '%Facebook%' OR traffic_source LIKE '%YouTube%' THEN 'Social Media'
         WHEN traffic_source LIKE '%Email%' THEN 'Email' ELSE 'Direct' END
      AS traffic_source_category,
    uri, event_type
  FROM f
)"""

ENRICH_CLICKSTREAM_SQL = _ENRICHED_CLICKS + "\nSELECT * FROM e\n"

RECENT_CLICK_EVENTS_SQL = _ENRICHED_CLICKS + """
SELECT * FROM e WHERE id IS NOT NULL
ORDER BY id DESC, user_id, session_id, ip_address, city, state, browser, is_mobile,
         traffic_source, traffic_source_category, uri, event_type
LIMIT 10
"""

TRAFFIC_BREAKDOWN_SQL = _ENRICHED_CLICKS + """
SELECT traffic_source_category, COUNT(*)::BIGINT AS total_events,
       COUNT(*) FILTER (WHERE is_mobile = 'Yes')::BIGINT AS mobile_events
FROM e GROUP BY 1 ORDER BY 2 DESC, 1
"""

DEVICE_SEGMENTS_SQL = _ENRICHED_CLICKS + """
SELECT is_mobile, COUNT(*)::BIGINT AS event_count FROM e GROUP BY 1
"""

TRAFFIC_ATTRIBUTION_SQL = _ENRICHED_CLICKS + """
SELECT traffic_source_category, COUNT(DISTINCT user_id)::BIGINT AS unique_users FROM e GROUP BY 1
"""

PAGE_EVENT_COUNTS_SQL = _ENRICHED_CLICKS + """
SELECT uri, event_type, COUNT(*)::BIGINT AS event_count FROM e GROUP BY 1, 2
"""

_Q = "'\"' || replace({c}, '\"', '\"\"') || '\"'"

CLICK_RECORD_ENVELOPES_SQL = _ENRICHED_CLICKS + """, lab AS (
  SELECT seq, id_t, user_id_t, session_id, ip_address, city, state, browser,
    CASE WHEN browser LIKE '%Mobile%' OR browser LIKE '%iPhone%' OR browser LIKE '%Android%'
              OR browser LIKE '%iPad%' THEN 'Yes' ELSE 'No' END AS is_mobile,
    traffic_source,
    CASE WHEN traffic_source LIKE '%Google%' OR traffic_source LIKE '%Bing%' THEN 'Search Engine'
         WHEN traffic_source LIKE '%Facebook%' OR traffic_source LIKE '%YouTube%' THEN 'Social Media'
         WHEN traffic_source LIKE '%Email%' THEN 'Email' ELSE 'Direct' END
      AS traffic_source_category,
    uri, event_type
  FROM f
), line AS (
  SELECT seq, """ + " || ',' || ".join(_Q.format(c=c) for c in [
    "id_t", "user_id_t", "session_id", "ip_address", "city", "state", "browser", "is_mobile",
    "traffic_source", "traffic_source_category", "uri", "event_type"]) + """ || chr(10) AS l
  FROM lab
)
SELECT c.seq, CASE WHEN line.seq IS NULL THEN 'ProcessingFailed' ELSE 'Ok' END AS result,
       CASE WHEN line.seq IS NULL THEN c.data ELSE encode(line.l) END AS data
FROM stream_records c LEFT JOIN line ON c.seq = line.seq
WHERE c.stream = 'clicks'
"""
