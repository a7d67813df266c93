"""Nearest site (road node, centroid) for every point, exactly, by joins on grid cells.

Almost every point has a site close by: it is found among the sites of the point's cell and the eight around
it, with larger cells in a second round. Points far from all sites are few. Their distinct places go down a tree
of cells from the top, keeping the cells that can hold the nearest site, so that no list of all sites is needed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityflow.session import BROADCAST_MAX_ROWS, cut_lineage

ROUNDS = 2
FANOUT = 3  # cells of one level per side of a cell of the next


def _block_index(sites: DataFrame, cell: float) -> DataFrame:
    """(cx, cy) -> sites of that cell and its eight neighbours."""
    around = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    s = sites.select(F.struct("site_id", "x", "y").alias("site"), F.floor(F.col("x") / cell).alias("x0"),
                     F.floor(F.col("y") / cell).alias("y0"), F.explode(around).alias("o"))
    return s.groupBy((F.col("x0") + F.col("o.dx")).alias("_cx"), (F.col("y0") + F.col("o.dy")).alias("_cy")).agg(
        F.collect_list("site").alias("_sites"))


def _by_distance(site: Column, x: str, y: str) -> Column:
    """Sorts by squared distance, then by id."""
    return F.struct((F.pow(site["x"] - F.col(x), 2) + F.pow(site["y"] - F.col(y), 2)).alias("d2"),
                    site["site_id"].alias("site_id"), site["x"].alias("x"), site["y"].alias("y"))


def _children(cells: DataFrame, level: int) -> DataFrame:
    """Occupied cells of a level, by the cell of the next level that holds them."""
    def at(c: str, k: int) -> Column:
        return F.floor(F.col(c) / F.lit(FANOUT ** k))

    return cells.select(at("cx", level).alias("cx"), at("cy", level).alias("cy"), at("cx", level + 1).alias("_px"),
                        at("cy", level + 1).alias("_py")).distinct()


def _descend(places: DataFrame, sites: DataFrame, cell: float, span: float) -> DataFrame:
    """far_x, far_y and the nearest site of places anywhere."""
    x, y = F.col("far_x"), F.col("far_y")
    sites = cut_lineage(sites.withColumn("cx", F.floor(F.col("x") / cell)).withColumn("cy", F.floor(F.col("y") / cell)))
    cells = sites.select("cx", "cy").distinct()
    top = max(math.ceil(math.log(max(span / cell, 1.0), FANOUT)), 0)
    # cells as wide as all sites together: four at most
    first = _children(cells, top).select("cx", "cy").collect()
    found = places.withColumn("cell", F.explode(F.array(*[
        F.struct(F.lit(r["cx"]).alias("cx"), F.lit(r["cy"]).alias("cy")) for r in first])))
    for level in range(top - 1, -1, -1):
        size = cell * FANOUT ** level
        step = found.select("far_x", "far_y", F.col("cell.cx").alias("_px"), F.col("cell.cy").alias("_py")).join(
            _children(cells, level), ["_px", "_py"])

        def sides(at: Column, c: str) -> tuple[Column, Column]:
            """Least and greatest distance along one axis to the cell."""
            low, high = F.col(c) * size - at, at - (F.col(c) + 1) * size
            return F.greatest(low, high, F.lit(0.0)), F.greatest(F.abs(low), F.abs(high))

        (near_x, far_x), (near_y, far_y) = sides(x, "cx"), sides(y, "cy")
        step = step.groupBy("far_x", "far_y").agg(
            F.collect_list(F.struct("cx", "cy", (near_x * near_x + near_y * near_y).alias("least"))).alias("cells"),
            F.min(far_x * far_x + far_y * far_y).alias("bound"))
        slack = F.col("bound") * (1 + 1e-9)
        found = step.select("far_x", "far_y", F.explode(F.filter("cells", lambda c: c["least"] <= slack)).alias("cell"))
    last = found.select("far_x", "far_y", "cell.cx", "cell.cy").join(sites, ["cx", "cy"])
    site = F.struct("site_id", "x", "y")
    return last.groupBy("far_x", "far_y").agg(F.min(_by_distance(site, "far_x", "far_y")).alias("_far"))


def with_nearest_site(points: DataFrame, sites: DataFrame, x: str, y: str, cell: float, out: str = "nearest") -> DataFrame:
    """Adds `out`: (d2, site_id, x, y) of the site nearest to the point in the plane, ties by the smallest id.

    sites: site_id, x, y. Null for points without a place and where there are no sites. A block's best site is
    final when it is nearer than one cell, as nothing outside the block can then be nearer.
    """
    ext = sites.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y"), F.count(F.lit(1))).first()
    small = 9 * ext[4] <= BROADCAST_MAX_ROWS  # every index lists a site at most nine times
    df, best, size = points.withColumn(out, F.lit(None).cast("struct<d2: double, site_id: bigint, x: double, y: double>")), F.col(out), cell
    if ext[0] is None:
        return df
    for _ in range(ROUNDS):
        index = _block_index(sites, size)
        df = df.withColumn("_cx", F.when(best.isNull(), F.floor(F.col(x) / size))) \
               .withColumn("_cy", F.when(best.isNull(), F.floor(F.col(y) / size))) \
               .join(F.broadcast(index) if small else index, ["_cx", "_cy"], "left")
        hit = F.array_min(F.transform("_sites", lambda s: _by_distance(s, x, y)))
        df = df.withColumn("_hit", hit).withColumn(out, F.coalesce(best, F.when(F.col("_hit.d2") < size * size, F.col("_hit")))) \
               .drop("_cx", "_cy", "_sites", "_hit")
        size *= FANOUT
    places = cut_lineage(df.where(best.isNull() & F.col(x).isNotNull() & F.col(y).isNotNull())
                         .select(F.col(x).alias("far_x"), F.col(y).alias("far_y")).distinct())
    if places.isEmpty():
        return df
    far = _descend(places, sites, cell, max(ext[1] - ext[0], ext[3] - ext[2]))
    return df.join(far, (F.col(x) == F.col("far_x")) & (F.col(y) == F.col("far_y")), "left") \
             .withColumn(out, F.coalesce(out, "_far")).drop("far_x", "far_y", "_far")
