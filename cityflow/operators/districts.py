"""District polygons: area centroids and point-in-polygon assignment with nearest-centroid fallback.

Districts are cut into grid cells. A point looks up its cell: where a district covers the whole cell, nothing
is left to test, and where a border runs through it, the point is tested against the edges beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.operators.nearest import with_nearest_site
from cityflow.session import bounded_broadcast, cut_lineage

CELL_DEG = 0.005


def _edges(ring):
    n = F.size(ring)
    return F.zip_with(F.slice(ring, 1, n - 1), F.slice(ring, 2, n - 1), lambda a, b: F.struct(
        a[0].alias("x1"), a[1].alias("y1"), b[0].alias("x2"), b[1].alias("y2")))


def with_area_centroid(districts: DataFrame) -> DataFrame:
    """Adds cx, cy: the area centroid of each closed ring (shoelace formula)."""
    e = _edges(F.col("ring"))

    def cross(s):
        return s["x1"] * s["y2"] - s["x2"] * s["y1"]

    a2 = F.aggregate(e, F.lit(0.0), lambda acc, s: acc + cross(s))
    sx = F.aggregate(e, F.lit(0.0), lambda acc, s: acc + (s["x1"] + s["x2"]) * cross(s))
    sy = F.aggregate(e, F.lit(0.0), lambda acc, s: acc + (s["y1"] + s["y2"]) * cross(s))
    return districts.withColumn("cx", sx / (3.0 * a2)).withColumn("cy", sy / (3.0 * a2))


def _contains(edges, x, y, eps: float = 1e-12):
    """Ray casting with the boundary counted as inside."""
    def on_edge(s):
        crs = (s["x2"] - s["x1"]) * (y - s["y1"]) - (s["y2"] - s["y1"]) * (x - s["x1"])
        return (F.abs(crs) <= eps) & (x >= F.least(s["x1"], s["x2"])) & (x <= F.greatest(s["x1"], s["x2"])) \
            & (y >= F.least(s["y1"], s["y2"])) & (y <= F.greatest(s["y1"], s["y2"]))

    def crosses(s):
        straddles = (s["y1"] > y) != (s["y2"] > y)
        x_at = (s["x2"] - s["x1"]) * (y - s["y1"]) / (s["y2"] - s["y1"]) + s["x1"]
        return straddles & (x < x_at)

    odd = F.aggregate(edges, F.lit(False), lambda acc, s: acc != F.coalesce(crosses(s), F.lit(False)))
    return F.exists(edges, on_edge) | odd


def _row_of(value, size: float):
    return F.floor(value / size)


def district_cover(districts: DataFrame, cell: float = CELL_DEG) -> DataFrame:
    """(cx, cy) -> districts that touch the cell, by id: inner ones cover it, others come with edges to test.

    The edges are those that share the cell's height, which is all that a ray through the cell can meet.
    """
    d = districts.select("district_id", _edges(F.col("ring")).alias("edges"))
    e = d.select("district_id", "edges", F.array_min(F.transform("edges", lambda s: s["x1"])).alias("w"),
                 F.array_max(F.transform("edges", lambda s: s["x1"])).alias("e"),
                 F.array_min(F.transform("edges", lambda s: s["y1"])).alias("s"),
                 F.array_max(F.transform("edges", lambda s: s["y1"])).alias("n"))
    rows = e.withColumn("cy", F.explode(F.sequence(_row_of(F.col("s"), cell), _row_of(F.col("n"), cell)))).withColumn(
        "edges", F.filter("edges", lambda s: (_row_of(F.greatest(s["y1"], s["y2"]), cell) >= F.col("cy"))
                          & (_row_of(F.least(s["y1"], s["y2"]), cell) <= F.col("cy"))))
    cells = rows.withColumn("cx", F.explode(F.sequence(_row_of(F.col("w"), cell), _row_of(F.col("e"), cell))))

    def crosses_cell(s):
        """The edge's box meets the cell, and its line does not leave all corners on one side."""
        corners = [((F.col("cx") + i) * cell, (F.col("cy") + j) * cell) for i in (0, 1) for j in (0, 1)]
        sides = [(s["x2"] - s["x1"]) * (y - s["y1"]) - (s["y2"] - s["y1"]) * (x - s["x1"]) for x, y in corners]
        return ((_row_of(F.greatest(s["x1"], s["x2"]), cell) >= F.col("cx")) & (_row_of(F.least(s["x1"], s["x2"]), cell) <= F.col("cx"))
                & (F.least(*sides) <= 1e-12) & (F.greatest(*sides) >= -1e-12))

    middle = [(F.col(c) + 0.5) * cell for c in ("cx", "cy")]
    cells = cells.withColumn("edge", F.exists("edges", crosses_cell))
    cells = cells.where(F.col("edge") | _contains(F.col("edges"), *middle))
    entry = F.struct("district_id", F.when(F.col("edge"), F.col("edges")).alias("edges"))
    return cells.groupBy("cx", "cy").agg(F.array_sort(F.collect_list(entry), lambda a, b: a["district_id"] - b["district_id"]
                                                      ).alias("_districts"))


def assign_district(points: DataFrame, districts: DataFrame, lon: str, lat: str, cell: float = CELL_DEG) -> DataFrame:
    """district_id of the lowest-id ring containing the point ('inside'), else of the nearest centroid ('nearest')."""
    x, y = F.col(lon), F.col(lat)
    cover = bounded_broadcast(cut_lineage(district_cover(districts, cell).withColumnsRenamed({"cx": "_cx", "cy": "_cy"})))
    found = points.withColumn("_cx", _row_of(x, cell)).withColumn("_cy", _row_of(y, cell)).join(cover, ["_cx", "_cy"], "left")
    holds = F.filter("_districts", lambda d: d["edges"].isNull() | _contains(d["edges"], x, y))
    found = found.withColumn("_in", F.get(holds, 0)["district_id"]).drop("_cx", "_cy", "_districts")
    centroids = with_area_centroid(districts).select(F.col("district_id").cast("long").alias("site_id"),
                                                     F.col("cx").alias("x"), F.col("cy").alias("y"))
    # only points outside every ring look for a centroid
    found = found.withColumn("_x", F.when(F.col("_in").isNull(), x)).withColumn("_y", F.when(F.col("_in").isNull(), y))
    found = with_nearest_site(found, centroids, "_x", "_y", 10 * cell, "_near")
    nearest = F.col("_near.site_id").cast(districts.schema["district_id"].dataType)
    return found.withColumn("district_id", F.coalesce("_in", nearest)) \
                .withColumn("method", F.when(F.col("_in").isNotNull(), "inside").otherwise("nearest")) \
                .drop("_in", "_x", "_y", "_near")
