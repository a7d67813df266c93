"""Zone file cleaning and point-in-zone assignment on made-up zones with overlaps, edges and gaps."""

from pyspark.sql import functions as F

from cityflow.operators.zones import assign_zone, containing_zones, load_zones, zone_index

ZONE_SCHEMA = ("line_no int, zone_id string, zone_name string, lon_min string, lon_max string, lat_min string, "
               "lat_max string")


def _zones(spark):
    rows = [(1, "zone_id", "zone_name", "lon_min", "lon_max", "lat_min", "lat_max"),
            (2, "5", "Five", "-7.62", "-7.585", "33.56", "33.585"),
            (3, "12", " Twelve ", "-7.73", "-7.60", "33.512", "33.60"),
            (4, "13", "Thirteen", "-7.596", "-7.615", " 33.57 ", "33.59"),  # lon bounds swapped
            (5, "17", "Short", "-7.70", None, None, None),
            (6, "18", "Bad", "n/a", "-7.50", "33.50", "33.55"),
            (7, "5", "Five again", "0", "1", "0", "1")]
    return spark.createDataFrame(rows, ZONE_SCHEMA)


def test_catalog_skips_and_repairs(spark):
    z = {r["zone_id"]: r for r in load_zones(_zones(spark)).collect()}
    assert sorted(z) == [5, 12, 13]
    assert z[13]["lon_min"] == -7.615 and z[13]["lon_max"] == -7.596
    assert z[12]["zone_name"] == "Twelve"
    assert z[5]["zone_name"] == "Five"
    assert abs(z[5]["centroid_lon"] - (-7.62 + -7.585) / 2) < 1e-12


def test_lowest_id_wins_and_all_containing(spark):
    zones = load_zones(_zones(spark))
    idx = zone_index(zones)
    pts = spark.createDataFrame([(1, -7.605, 33.577), (2, -7.79, 33.41), (3, -7.62, 33.56)], "id int, lon double, lat double")
    first = {r["id"]: r["zone_id"] for r in assign_zone(pts, idx, "lon", "lat", out_of_bounds=True).collect()}
    assert first == {1: 5, 2: 0, 3: 5}
    every = containing_zones(pts, idx, "lon", "lat").groupBy("id").agg(F.sort_array(F.collect_list("zone_id")).alias("z"))
    got = {r["id"]: r["z"] for r in every.collect()}
    assert got == {1: [5, 12, 13], 2: [-1], 3: [5, 12]}


def test_index_cells_do_not_change_answers(spark):
    zones = load_zones(_zones(spark))
    pts = spark.range(2000).select(F.col("id"), (F.lit(-7.75) + F.rand(1) * 0.2).alias("lon"),
                                   (F.lit(33.5) + F.rand(2) * 0.12).alias("lat"))
    a = {r["id"]: r["zone_id"] for r in assign_zone(pts, zone_index(zones, 0.01), cell_deg=0.01).collect()}
    b = {r["id"]: r["zone_id"] for r in assign_zone(pts, zone_index(zones, 0.003), cell_deg=0.003).collect()}
    z = zones.collect()
    for r in pts.collect():
        inside = sorted(q["zone_id"] for q in z if q["lon_min"] <= r["lon"] <= q["lon_max"]
                        and q["lat_min"] <= r["lat"] <= q["lat_max"])
        want = inside[0] if inside else None
        assert a[r["id"]] == want and b[r["id"]] == want
