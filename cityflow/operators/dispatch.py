"""Dispatch: match ride requests to free taxis, in the origin zone first, then after a delay in the nearest
other zone with a free taxi.

A taxi holds its last known position until its next ping; it is free while its status there is 'available'.
A request takes the free taxi of its zone with the oldest last ping, else `fallback_s` later the first free
taxi of the nearest other zone. A match leases the taxi for `lease_s` or until its next ping.

Each match changes the next request's choices, so events are replayed in the order of their time.
`Dispatcher` holds what that needs: the fleet, the leases and the waiting requests. The streaming matcher keeps
it in Spark's state store. The batch job cuts the log into parts of similar size in time and replays them side
by side: a part starts from the fleet as its earlier parts leave it. Leases and waiting requests that cross an
edge are handed on, and parts that started without them are replayed until every part has what the one before
it hands on. A long history therefore costs one fleet for each part, however long taxis are silent.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityflow.config import (DISPATCH_FARE, DISPATCH_SPEED_KMH, FALLBACK_SECONDS, LEASE_SECONDS, MIN_ETA_SECONDS)
from cityflow.functions.geo import haversine_km
from cityflow.operators.ordered import bucketed
from cityflow.session import cut_lineage

SECOND = 1_000_000  # times are whole microseconds
EVENTS_PER_PART = 1_000_000


class Dispatcher:
    """A city's fleet, leases and waiting requests at one moment, moved on event by event.

    `emit(trip_id, taxi_id, zone, last_ping, matched_at, same_zone)` gets the outcome of every request; taxi,
    zone, ping and time are None where no taxi was found. Of events at one time, pings come first, then waiting
    requests, then new ones.
    """

    def __init__(self, nearest: dict[int, list[int]], fallback_s: int, lease_s: int, emit: Callable[..., None]):
        self.nearest, self.emit = nearest, emit
        self.fallback, self.lease = fallback_s * SECOND, lease_s * SECOND
        self.fleet: dict[str, tuple[int, int, bool]] = {}  # last ping, zone, available
        self.booked: dict[str, int] = {}                   # since when; a later ping ends it
        self.waiting: list[tuple[int, int, str, int]] = []  # due, msg_id, trip_id, zone
        self._free: dict[int, list[tuple[int, str]]] = {}   # by zone, the oldest ping first; checked when taken
        self._leased: dict[int, list[tuple[int, int, str]]] = {}

    def ping(self, at: int, zone: int, taxi: str, available: bool) -> None:
        """A position; one older than the last known is ignored."""
        if taxi in self.fleet and (at, zone) < self.fleet[taxi][:2]:
            return
        self.fleet[taxi] = (at, zone, available)
        if self.booked.get(taxi, at) < at:
            del self.booked[taxi]
        if available:
            heapq.heappush(self._free.setdefault(zone, []), (at, taxi))

    def request(self, at: int, msg_id: int, trip: str, zone: int, asked_at: int | None = None) -> None:
        """A request tried at a time, its own unless it came late; without a taxi it waits, counted from its own time."""
        if not self._take(zone, at, trip, True):
            heapq.heappush(self.waiting, ((at if asked_at is None else asked_at) + self.fallback, msg_id, trip, zone))

    def retry(self, before: int) -> None:
        """Waiting requests that are due before a time try the other zones, nearest first."""
        while self.waiting and self.waiting[0][0] < before:
            due, _, trip, zone = heapq.heappop(self.waiting)
            if not any(self._take(other, due, trip, False) for other in self.nearest.get(zone, ())):
                self.emit(trip, None, None, None, None, None)

    def _take(self, zone: int, at: int, trip: str, same_zone: bool) -> bool:
        free, leased = self._free.get(zone, []), self._leased.setdefault(zone, [])
        while leased and leased[0][0] <= at:
            heapq.heappush(free, heapq.heappop(leased)[1:])
        while free:
            ping, taxi = free[0]
            since = self.booked.get(taxi)
            if self.fleet[taxi] != (ping, zone, True):
                heapq.heappop(free)
            elif since is not None and since + self.lease > at:
                heapq.heappush(leased, (since + self.lease, *heapq.heappop(free)))
            else:
                self.booked[taxi] = at
                self.emit(trip, taxi, zone, ping, at, same_zone)
                return True
        return False


# What a part of the log is replayed from: the fleet, leases and waiting requests at its start, then its events.
KNOWN, LEASE, WAITING, PING, REQUEST, END = range(6)
_EVENT = "part long, kind int, at long, zone int, id string, msg_id long, available boolean"
_OUTCOME = f"{_EVENT}, trip_id string, last_ping long, same_zone boolean"


def nearest_zones(proximity: DataFrame) -> dict[int, list[int]]:
    """The other zones of every zone, nearest first."""
    order: dict[int, list[int]] = {}
    for r in sorted(proximity.select("zone_id", "rank", "other_zone_id").collect()):
        order.setdefault(int(r["zone_id"]), []).append(int(r["other_zone_id"]))
    return order


def _replay_part(nearest: dict[int, list[int]], fallback_s: int, lease_s: int):
    def replay(rows: pd.DataFrame) -> pd.DataFrame:
        part, out = int(rows["part"].iloc[0]), []

        def emit(trip, taxi, zone, ping, at, same_zone):
            out.append((part, REQUEST, at, zone, taxi, 0, None, trip, ping, same_zone))

        city = Dispatcher(nearest, fallback_s, lease_s, emit)
        rows = rows.assign(live=rows["kind"] >= PING).sort_values(["live", "at", "kind", "zone", "msg_id", "id"])
        for kind, at, zone, name, msg_id, available in zip(
                *(rows[c].tolist() for c in ("kind", "at", "zone", "id", "msg_id", "available"))):
            if kind in (KNOWN, PING):
                if kind == PING:
                    city.retry(at)
                city.ping(at, int(zone), name, available)
            elif kind == REQUEST:
                city.retry(at + 1)
                city.request(at, int(msg_id), name, int(zone))
            elif kind == LEASE:
                city.booked[name] = at
            elif kind == WAITING:
                heapq.heappush(city.waiting, (at, int(msg_id), name, int(zone)))
            else:
                city.retry(at)
                out += [(part, LEASE, since, None, taxi, 0, None, None, None, None)
                        for taxi, since in city.booked.items() if since + city.lease > at]
                out += [(part, WAITING, due, zone, trip, msg_id, None, None, None, None)
                        for due, msg_id, trip, zone in city.waiting]
                city.waiting = []
        city.retry(1 << 62)
        return pd.DataFrame(out, columns=[c.split()[0] for c in _OUTCOME.split(", ")])
    return replay


def _fleet_at_start(events: DataFrame, parts: DataFrame) -> DataFrame:
    """The last position before each part of every taxi seen in an earlier one."""
    last = events.filter(F.col("kind") == PING).groupBy("id", "part").agg(
        F.max_by(F.struct("at", "zone", "available"), F.struct("at", "zone")).alias("p"))
    to = F.coalesce(F.lead("part").over(Window.partitionBy("id").orderBy("part")), F.col("final"))
    held = last.crossJoin(F.broadcast(parts.agg(F.max("part").alias("final")))).withColumn("to", to)
    return held.filter("part < to").select(
        F.explode(F.sequence(F.col("part") + 1, "to")).alias("part"), F.lit(KNOWN).alias("kind"), "p.at", "p.zone", "id",
        F.lit(0).cast("long").alias("msg_id"), "p.available")


def _digests(carried: DataFrame, name: str) -> DataFrame:
    return carried.groupBy("part").agg(F.struct(F.count("*"), F.bit_xor(F.xxhash64("kind", "at", "zone", "id"))).alias(name))


def replay_log(positions: DataFrame, requests: DataFrame, nearest: dict[int, list[int]], fallback_s: int, lease_s: int,
               events_per_part: int = EVENTS_PER_PART) -> DataFrame:
    """Outcome of every request: trip_id, taxi_id, taxi_zone, last_ping, matched_at and same_zone (nulls: no taxi)."""
    at, none = (lambda c: F.unix_micros(c).alias("at")), F.lit(None)
    pings = positions.select(F.lit(PING).alias("kind"), at("event_time"), F.col("zone_id").cast("int").alias("zone"),
                             F.col("taxi_id").alias("id"), F.lit(0).cast("long").alias("msg_id"),
                             F.coalesce(F.lower("status") == "available", F.lit(False)).alias("available"))
    asked = requests.select(F.lit(REQUEST).alias("kind"), at("requested_at"), F.col("origin_zone").cast("int").alias("zone"),
                            F.col("trip_id").alias("id"), F.col("msg_id").cast("long"), none.cast("boolean").alias("available"))
    events = cut_lineage(pings.unionByName(asked))
    columns = [c.split()[0] for c in _EVENT.split(", ")]
    events = bucketed(events, "at", events, events_per_part).withColumnRenamed("_bucket", "part").select(*columns)
    parts = cut_lineage(events.groupBy("part").agg(F.min("at").alias("start")))
    after = F.lead("start").over(Window.orderBy("part"))  # one row for each part
    ends = parts.select("part", F.lit(END).alias("kind"), after.alias("at"), none.cast("int").alias("zone"),
                        none.cast("string").alias("id"), F.lit(0).cast("long").alias("msg_id"), none.cast("boolean").alias("available")
                        ).filter("at is not null")
    several = not ends.isEmpty()
    whole = events.unionByName(_fleet_at_start(events, parts)).unionByName(ends) if several else events

    def replay(rows: DataFrame) -> DataFrame:
        return cut_lineage(rows.groupBy("part").applyInPandas(_replay_part(nearest, fallback_s, lease_s), _OUTCOME))

    outcomes = replay(whole)
    begun_with = outcomes.limit(0).select(*columns)
    while several:
        handed_on = outcomes.filter(F.col("kind") != REQUEST).withColumn("part", F.col("part") + 1).select(*columns)
        wrong = cut_lineage(_digests(handed_on, "now").join(_digests(begun_with, "then"), "part", "full").filter(
            ~F.col("now").eqNullSafe(F.col("then"))).select("part"))
        if wrong.isEmpty():
            break
        again = replay(whole.unionByName(handed_on).join(F.broadcast(wrong), "part", "left_semi"))
        outcomes = cut_lineage(outcomes.join(F.broadcast(wrong), "part", "left_anti").unionByName(again))
        begun_with = handed_on
    return outcomes.filter(F.col("kind") == REQUEST).select(
        "trip_id", F.col("id").alias("taxi_id"), F.col("zone").alias("taxi_zone"),
        F.timestamp_micros("last_ping").alias("last_ping"), F.timestamp_micros("at").alias("matched_at"), "same_zone")


REQUEST_COLUMNS = ["trip_id", "rider_id", "origin_zone", "destination_zone", "requested_at", "msg_id"]
MATCH_COLUMNS = [*REQUEST_COLUMNS, "taxi_id", "taxi_zone", "last_ping", "matched_at"]


def with_arrival(outcomes: DataFrame, zones: DataFrame, speed_kmh: float = DISPATCH_SPEED_KMH,
                 min_eta_s: int = MIN_ETA_SECONDS) -> DataFrame:
    """Adds the ETA, from the centroid of the taxi's zone to that of the origin, and the SLA flag (same zone)."""
    def centroid(zone: str, prefix: str) -> DataFrame:
        return zones.select(F.col("zone_id").alias(zone), F.col("centroid_lon").alias(f"{prefix}_lon"),
                            F.col("centroid_lat").alias(f"{prefix}_lat"))

    out = outcomes.join(centroid("taxi_zone", "t"), "taxi_zone", "left").join(centroid("origin_zone", "o"), "origin_zone", "left")
    eta = F.greatest(F.lit(min_eta_s), F.floor(haversine_km("t_lon", "t_lat", "o_lon", "o_lat") / speed_kmh * 3600))

    def if_matched(value: Column) -> Column:
        return F.when(F.col("taxi_id").isNotNull(), value)

    return out.select(*MATCH_COLUMNS, "call_type", if_matched(eta.cast("int")).alias("eta_seconds"),
                      if_matched(F.col("same_zone")).alias("matched_within_sla"))


def match_requests(requests: DataFrame, positions: DataFrame, zones: DataFrame, proximity: DataFrame,
                   fallback_s: int = FALLBACK_SECONDS, lease_s: int = LEASE_SECONDS,
                   events_per_part: int = EVENTS_PER_PART) -> DataFrame:
    """One row per request (unique by trip_id): matched taxi (or nulls), its zone, ETA and the SLA flag."""
    found = replay_log(positions, requests, nearest_zones(proximity), fallback_s, lease_s, events_per_part)
    return with_arrival(requests.select(*REQUEST_COLUMNS, "call_type").join(found, "trip_id", "left"), zones)


def trip_records(outcomes: DataFrame, city: str, fare: float = DISPATCH_FARE) -> DataFrame:
    """Matched trips in the serving layout (keyed by trip id)."""
    m = outcomes.where(F.col("taxi_id").isNotNull())
    return m.select(F.lit(city).alias("city"), F.to_date("requested_at").alias("date_bucket"),
                    F.col("requested_at").alias("created_at"), "trip_id", "rider_id", "taxi_id", "origin_zone",
                    F.col("destination_zone").alias("dest_zone"), F.lit("matched").alias("status"),
                    F.lit(fare).cast("decimal(10,2)").alias("fare"), "eta_seconds", "matched_within_sla")


def unmatched(outcomes: DataFrame) -> DataFrame:
    """Requests that found no taxi in their zone nor in any other zone after the delay."""
    return outcomes.where(F.col("taxi_id").isNull()).select(
        "trip_id", "rider_id", "origin_zone", "destination_zone", "requested_at", "call_type",
        F.lit("unmatched").alias("status"))


def match_quality(outcomes: DataFrame, as_of, hours: int = 24, top: int = 3) -> DataFrame:
    """Over the last `hours` before as_of: SLA match share, unmatched rate and the busiest origin zones."""
    t = F.lit(as_of).cast("timestamp")
    o = outcomes.where((F.col("requested_at") > t - F.expr(f"INTERVAL {hours} HOURS")) & (F.col("requested_at") <= t))
    s = o.agg(F.count(F.lit(1)).alias("n_requests"),
              F.avg(F.coalesce(F.col("matched_within_sla"), F.lit(False)).cast("double")).alias("sla_match_share"),
              F.avg(F.col("taxi_id").isNull().cast("double")).alias("unmatched_rate"), F.lit(1).alias("_k"))
    z = o.groupBy("origin_zone").agg(F.count(F.lit(1)).alias("n"))
    zr = z.withColumn("_r", F.row_number().over(Window.orderBy(F.col("n").desc(), "origin_zone"))) \
          .where(F.col("_r") <= top)
    tops = zr.agg(F.transform(F.array_sort(F.collect_list(F.struct("_r", "origin_zone"))),
                              lambda x: x["origin_zone"]).alias("top_zones")).withColumn("_k", F.lit(1))
    return s.join(tops, "_k", "left").select(t.alias("as_of"), F.col("n_requests").cast("bigint"), "sla_match_share",
                                             "unmatched_rate", "top_zones")


def daily_scorecard(trips: DataFrame, day) -> DataFrame:
    """For one day: matched trip count, mean fare and mean ETA."""
    d = trips.where(F.col("date_bucket") == F.lit(day).cast("date"))
    return d.agg(F.lit(day).cast("date").alias("day"), F.count(F.lit(1)).cast("bigint").alias("n_trips"),
                 F.avg(F.col("fare").cast("double")).alias("mean_fare"),
                 F.avg("eta_seconds").alias("mean_eta_s"))
