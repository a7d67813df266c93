"""Live message parsing, validation, lateness and anonymisation of GPS pings and ride requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cityflow.config import CITY_BOX, LATENESS_SECONDS, MAX_SPEED_KMH, Box
from cityflow.functions.geo import in_box
from cityflow.functions.text import INT_RE, clean_text, strip, to_int, to_number
from cityflow.functions.timefmt import parse_iso_datetime
from cityflow.operators.ordered import ROWS_PER_BUCKET, running_aggregate
from cityflow.operators.zones import assign_zone

PING_FIELDS = ["taxi_id", "timestamp", "lat", "lon", "speed", "status", "trip_id"]
# "_bad" receives the raw text of payloads that are not a JSON object (broken JSON, arrays, scalars)
BAD = "_bad"
JSON_OPTIONS = {"columnNameOfCorruptRecord": BAD, "mode": "PERMISSIVE"}

REQUEST_FIELDS = [("trip_id", "tripId"), ("rider_id", "riderId"), ("origin_zone", "originZone"),
                  ("destination_zone", "destinationZone"), ("requested_at", "requestedAt"),
                  ("call_type", "callType")]

PING_COLUMNS = ["msg_id", "taxi_id", "event_time", "lat", "lon", "speed", "status", "trip_id", "reject_reason"]
REQUEST_COLUMNS = ["msg_id", "trip_id", "rider_id", "origin_zone", "destination_zone", "requested_at",
                   "call_type", "reject_reason"]

# Reject reasons of the ping normalizer, in precedence order after parsing.
PING_OUTCOMES = ["parse_errors", "bad_events", "invalid_bbox", "speed_too_high", "dropped_late",
                 "zone_not_found", "accepted"]


def parse_once(df: DataFrame) -> DataFrame:
    """Fence a parsed frame so later filters are not pushed into the scan.

    Predicates on parsed fields would otherwise be rewritten onto the raw
    payload, running the JSON parser again for every field they touch. The
    one-element generator below is not crossed by predicate pushdown, so each
    payload is parsed exactly once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def _payload(text: F.Column, fields: list[str]) -> F.Column:
    """The text's fields as `found`; `_object` is false unless it is exactly one JSON object.

    The JSON parser stops after the first value and would overlook what follows it. Inside an
    outer object, anything behind the payload breaks the syntax or hides the closing field.
    """
    inner = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    outer = T.StructType([T.StructField("payload", inner), T.StructField("whole", T.BooleanType()),
                          T.StructField(BAD, T.StringType())])
    return F.from_json(F.concat(F.lit('{"payload":'), text, F.lit(',"whole":true}')), outer, JSON_OPTIONS)


def _is_object(parsed: F.Column) -> F.Column:
    """True when the text was one JSON object (arrays, scalars, broken, further or empty text are not)."""
    return F.coalesce(parsed["whole"] & parsed["payload"].isNotNull() & parsed[BAD].isNull(), F.lit(False))


def parse_pings(ping_log: DataFrame) -> DataFrame:
    """Typed pings with a reject reason (null when usable).

    Keeps msg_id, msg_key, received_at and the trimmed timestamp text beside
    the typed columns, for the publishing and freshness jobs.
    """
    p = F.col("payload")
    x = ping_log.select(
        "msg_id", "msg_key", "received_at",
        (p.isNull() | (strip(p) == "")).alias("_blank"),
        _payload(p, PING_FIELDS).alias("o"),
    ).withColumn("_object", _is_object(F.col("o"))).withColumn("j", F.col("o.payload")).select(
        "msg_id", "msg_key", "received_at", "_blank", "_object",
        clean_text("j.taxi_id").alias("taxi_id"),
        clean_text("j.timestamp").alias("ts_text"),
        to_number("j.lat").alias("lat"),
        to_number("j.lon").alias("lon"),
        to_number("j.speed").alias("speed"),
        clean_text("j.status").alias("status"),
        F.coalesce(clean_text("j.trip_id"), F.lit("")).alias("trip_id"),
    ).withColumn("event_time", parse_iso_datetime("ts_text"))
    missing = (F.col("taxi_id").isNull() | F.col("ts_text").isNull() | F.col("lat").isNull()
               | F.col("lon").isNull() | F.col("speed").isNull() | F.col("status").isNull())
    reason = (F.when(F.col("_blank"), "bad_events")
              .when(~F.col("_object"), "parse_errors")
              .when(missing, "bad_events")
              .when(F.col("event_time").isNull(), "parse_errors"))
    x = x.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    keep = ["taxi_id", "event_time", "lat", "lon", "speed", "status", "trip_id", "ts_text"]
    return parse_once(x.select("msg_id", "msg_key", "received_at",
                               *[F.when(ok, F.col(c)).alias(c) for c in keep], "reject_reason"))


def parse_requests(request_log: DataFrame, default_call_type: str | None = None) -> DataFrame:
    """Typed ride requests with a reject reason; camelCase names win over snake_case."""
    p = F.col("payload")
    cols = {snake: F.coalesce(F.col(f"j.{camel}"), F.col(f"j.{snake}")) for snake, camel in REQUEST_FIELDS}
    x = request_log.select("msg_id", "received_at", _payload(p, [n for pair in REQUEST_FIELDS for n in pair]).alias("o")) \
                   .withColumn("_object", _is_object(F.col("o"))).withColumn("j", F.col("o.payload"))
    call_type = clean_text(cols["call_type"])
    if default_call_type is not None:
        call_type = F.coalesce(call_type, F.lit(default_call_type))
    x = x.select(
        "msg_id", "received_at", "_object",
        clean_text(cols["trip_id"]).alias("trip_id"),
        clean_text(cols["rider_id"]).alias("rider_id"),
        to_int(cols["origin_zone"]).alias("origin_zone"),
        to_int(cols["destination_zone"]).alias("destination_zone"),
        clean_text(cols["requested_at"]).alias("requested_text"),
        call_type.alias("call_type"),
    ).withColumn("requested_at", parse_iso_datetime("requested_text"))
    missing = (F.col("trip_id").isNull() | F.col("rider_id").isNull() | F.col("origin_zone").isNull()
               | F.col("destination_zone").isNull() | F.col("requested_text").isNull()
               | F.col("call_type").isNull())
    reason = (F.when(~F.coalesce(F.col("_object"), F.lit(False)), "parse_errors")
              .when(missing, "bad_events")
              .when(F.col("requested_at").isNull(), "bad_time")
              .when((F.col("origin_zone") < 1) | (F.col("destination_zone") < 1), "bad_zone"))
    x = x.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    keep = ["trip_id", "rider_id", "origin_zone", "destination_zone", "requested_at", "call_type"]
    return parse_once(x.select("msg_id", "received_at", *[F.when(ok, F.col(c)).alias(c) for c in keep],
                               "reject_reason"))


def tag_late(events: DataFrame, time_col: str, lateness_s: int = LATENESS_SECONDS, order_col: str = "msg_id",
             order_source: DataFrame | None = None, counts=None,
             rows_per_bucket: int = ROWS_PER_BUCKET, initial_max_us: int | None = None) -> DataFrame:
    """Append watermark and is_late.

    watermark = largest `time_col` among earlier rows in `order_col` order,
    minus the lateness (null for the first row); late means strictly before it.
    Only rows where `counts` holds (default: all) move the watermark.
    `initial_max_us` carries the largest time (epoch microseconds) seen
    before these rows, as a stream does from one micro-batch to the next.
    """
    t = F.unix_micros(F.col(time_col))
    x = events.withColumn("_t", t if counts is None else F.when(counts, t))
    x = running_aggregate(x, order_col, "_t", "_max_before", how="max", order_source=order_source,
                          rows_per_bucket=rows_per_bucket)
    if initial_max_us is not None:
        x = x.withColumn("_max_before", F.greatest(F.col("_max_before"), F.lit(int(initial_max_us))))
    wm = F.timestamp_micros(F.col("_max_before") - F.lit(lateness_s * 1_000_000))
    return x.withColumn("watermark", wm) \
            .withColumn("is_late", F.coalesce(F.col(time_col) < F.col("watermark"), F.lit(False))) \
            .drop("_t", "_max_before")


def classify_pings(late_tagged: DataFrame, index: DataFrame, box: Box = CITY_BOX,
                   max_speed: float = MAX_SPEED_KMH) -> DataFrame:
    """Apply the normalizer's rules to parsed, late-tagged pings.

    Adds zone_id / centroid of the lowest containing zone and `outcome`:
    invalid_bbox, speed_too_high, dropped_late, zone_not_found (first rule wins) or accepted.
    """
    z = assign_zone(late_tagged, index, "lon", "lat")
    outcome = (F.when(~in_box("lon", "lat", box), "invalid_bbox")
               .when(F.col("speed") > max_speed, "speed_too_high")
               .when(F.col("is_late"), "dropped_late")
               .when(F.col("zone_id").isNull(), "zone_not_found")
               .otherwise("accepted"))
    return z.withColumn("outcome", outcome)


def anonymize(accepted: DataFrame, city: str) -> DataFrame:
    """Position rows: the raw point is replaced by the zone centroid and the city is stamped."""
    return accepted.select(
        F.lit(city).alias("city"), F.col("zone_id").cast("int").alias("zone_id"), "event_time", "taxi_id",
        F.col("centroid_lat").alias("lat"), F.col("centroid_lon").alias("lon"), "speed", "status",
        "msg_id", "received_at", "ts_text", "trip_id",
    )


def upsert_positions(positions: DataFrame) -> DataFrame:
    """Last write wins per (city, zone_id, event_time, taxi_id): the largest msg_id is kept.

    Keeps msg_id and received_at (write time) of the winning message.
    """
    keys = ["city", "zone_id", "event_time", "taxi_id"]
    vals = [c for c in positions.columns if c not in keys]
    w = positions.groupBy(*keys).agg(F.max_by(F.struct(*vals), F.col("msg_id")).alias("_v"))
    return w.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in vals])


def dedup_requests(requests: DataFrame) -> DataFrame:
    """One request per trip_id: the one with the lowest msg_id."""
    vals = [c for c in requests.columns if c != "trip_id"]
    w = requests.groupBy("trip_id").agg(F.min_by(F.struct(*vals), F.col("msg_id")).alias("_v"))
    return w.select("trip_id", *[F.col(f"_v.{c}").alias(c) for c in vals])


def unify_events(positions: DataFrame, requests: DataFrame) -> DataFrame:
    """Bag union of vehicle and request events keyed by zone and time."""
    v = positions.select(F.lit("VEHICLE").alias("event_kind"), "zone_id", "event_time",
                         F.col("taxi_id").alias("entity_id"))
    r = requests.select(F.lit("REQUEST").alias("event_kind"), F.col("origin_zone").alias("zone_id"),
                        F.col("requested_at").alias("event_time"), F.col("trip_id").alias("entity_id"))
    return v.unionByName(r)


def outcome_counts(outcomes: DataFrame, outcome_col: str = "outcome", names: list[str] = PING_OUTCOMES) -> DataFrame:
    """Messages per outcome, always one row per known outcome (0 allowed)."""
    counts = outcomes.groupBy(outcome_col).agg(F.count(F.lit(1)).alias("n_messages"))
    spark = outcomes.sparkSession
    all_names = spark.createDataFrame([(n,) for n in names], f"{outcome_col} string")
    return F.broadcast(all_names).join(counts, outcome_col, "left") \
            .select(F.col(outcome_col).alias("outcome"),
                    F.coalesce("n_messages", F.lit(0)).cast("bigint").alias("n_messages"))


# Position messages as published by the normalizer, read back by downstream live jobs. The first
# usable alias wins for each field.
POSITION_ALIASES = {
    "zone_id": ["zoneId", "zone_id", "arrondissement_id"],
    "event_time_millis": ["eventTimeMillis", "event_time_millis"],
    "timestamp": ["timestamp"],
    "taxi_id": ["taxiId", "taxi_id"],
    "speed": ["speedKmh", "speed_kmh", "speed"],
    "lat": ["lat"], "lon": ["lon"], "status": ["status"], "city": ["city"],
}
POSITION_COLUMNS = ["city", "zone_id", "event_time", "taxi_id", "lat", "lon", "speed", "status"]


def parse_positions(messages: DataFrame, default_city: str | None = None, value_col: str = "value") -> DataFrame:
    """Typed positions from JSON position messages (camelCase or snake_case names, numbers as text).

    Event time comes from epoch milliseconds when given, else from the ISO timestamp; only the city has a
    default. Adds reject_reason: 'parse_errors' for text that is not a JSON object, 'bad_events' for a blank
    message and for any field missing or unusable. Rejected rows have no values.
    """
    text, names = F.col(value_col), [a for aliases in POSITION_ALIASES.values() for a in aliases]
    blank = text.isNull() | (strip(text) == "")
    x = messages.withColumn("o", _payload(text, names)).withColumn("_object", _is_object(F.col("o"))) \
                .withColumn("j", F.col("o.payload"))

    def first(field, conv):
        return F.coalesce(*[conv(F.col(f"j.{n}")) for n in POSITION_ALIASES[field]])

    millis = first("event_time_millis", lambda c: F.when(strip(c).rlike(INT_RE), strip(c).try_cast("long")))
    values = {
        "city": F.coalesce(first("city", clean_text), F.lit(default_city)), "zone_id": first("zone_id", to_int),
        "event_time": F.coalesce(F.timestamp_millis(millis), parse_iso_datetime(clean_text("j.timestamp"))),
        "taxi_id": first("taxi_id", clean_text), "lat": to_number("j.lat"), "lon": to_number("j.lon"),
        "speed": first("speed", to_number), "status": clean_text("j.status")}
    x = x.select(*[c for c in messages.columns if c != value_col], blank.alias("_blank"), "_object",
                 *[v.alias(f"_{c}") for c, v in values.items()])
    missing = F.lit(False)
    for c in POSITION_COLUMNS:
        missing = missing | F.col(f"_{c}").isNull()
    reason = F.when(F.col("_blank"), "bad_events").when(~F.col("_object"), "parse_errors").when(missing, "bad_events")
    x = x.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return parse_once(x.select(*[c for c in messages.columns if c != value_col],
                               *[F.when(ok, F.col(f"_{c}")).alias(c) for c in POSITION_COLUMNS], "reject_reason"))
