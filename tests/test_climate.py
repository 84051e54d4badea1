"""Climate jobs on small made-up readings."""
import math
import random

from kestrel.plans import climate
from kestrel.plans.weather import readings
from kestrel.sources.tables import HOURLY_TEMPS_SCHEMA


def table(spark, rows):
    """Readings from (station, month, day, hour, temp_f10, latitude, longitude)."""
    return spark.createDataFrame([(s, m, d, h, t, None, lat, lon, None, "AA", None) for s, m, d, h, t, lat, lon in rows],
                                 HOURLY_TEMPS_SCHEMA)


def test_gaps_are_filled_across_the_date_line_and_the_pole(spark):
    places = {"fiji": (-17.0, 179.9), "east": (-17.0, -179.9), "pole": (89.9, 0.0), "over": (89.9, 180.0), "lone": (10.0, 10.0)}
    rows = [(name, 1, 1, 1, None if name in ("fiji", "pole", "lone") else 500, *place) for name, place in places.items()]
    rows += [(name, 1, 1, 2, None, *place) for name, place in places.items()]  # an hour that nobody has
    rows += [("fiji", 1, 1, 1, None, *places["fiji"])]
    found = {(r.station, r.hour): (r.neighbour, r.distance_km) for r in climate.missing_hours_infill(table(spark, rows)).collect()}
    assert found["fiji", 1][0] == "east" and math.isclose(found["fiji", 1][1], 21.268, abs_tol=0.01)
    assert found["pole", 1][0] == "over" and math.isclose(found["pole", 1][1], 22.239, abs_tol=0.01)
    assert found["lone", 1][0] == "over" and found["lone", 1][1] > 5000  # beyond the near stations
    assert {found[name, 2] for name in places} == {(None, None)} and len(found) == 8


def test_infill_asks_farther_stations_only_where_the_nearest_have_no_reading(spark):
    line = {name: (45.0, 7.0 + 0.1 * k) for k, name in enumerate("abcdef")}  # "a" at one end, the others in order
    rows = [(name, 1, 1, hour, None if k < hour else 500 + k, *place) for hour in range(1, 7)
            for k, (name, place) in enumerate(line.items())]
    rows += [("f", 1, 1, 5, 700, *line["f"]), ("b", 1, 1, 3, 400, *line["b"])]  # the second fills a gap
    want = {("a", hour): "bcdef"[hour - 1] for hour in (1, 2, 4, 5)} | {("a", 3): "b", ("a", 6): None}
    for first, within_km in ((1, 250.0), (2, 20.0), (10, 1.0)):
        found = {(r.station, r.hour): r for r in climate.missing_hours_infill(table(spark, rows), within_km, first).collect()}
        assert {key: row.neighbour for key, row in found.items() if key[0] == "a"} == want
        assert ("b", 3) not in found and len(found) == 20
        assert math.isclose(found["a", 5].temp_c, (60.25 - 32) * 5 / 9)


def test_infill_keeps_missing_hours_without_station_or_time(spark):
    rows = [("a", None, 1, 1, None, 45.0, 7.0), ("b", None, 1, 1, 500, 45.0, 7.1), (None, 1, 1, 1, None, 45.0, 7.0),
            ("c", None, 1, 1, None, 45.0, 7.2), ("c", None, 1, 1, 500, 45.0, 7.2), ("b", 1, 1, 1, 500, 45.0, 7.1)]
    found = {tuple(r) for r in climate.missing_hours_infill(table(spark, rows)).collect()}
    assert found == {("a", None, 1, 1, None, None, None), (None, 1, 1, 1, None, None, None)}


def test_infill_reads_only_open_hours_again(spark, sf001):
    plan = climate.missing_hours_infill(readings(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert any("BroadcastHashJoin" in line and "LeftSemi" in line and "hour" in line for line in plan.splitlines())


def test_zones_are_settled_and_numbered(spark, sf001):
    df = readings(spark, sf001)
    zones = {r.station: (r.zone, r.distance) for r in climate.climate_zones(df, k=4).collect()}
    profiles = {r.station: r.profile for r in climate.yearly_profiles(df).collect()}
    members = {zone: [p for s, p in profiles.items() if zones[s][0] == zone] for zone, _ in zones.values() if zone}
    centres = {zone: [sum(month) / len(own) for month in zip(*own)] for zone, own in members.items()}
    different = {tuple(p) for p in profiles.values() if p}
    assert sorted(centres) == list(range(1, min(4, len(different)) + 1))
    assert [sum(centres[zone]) for zone in sorted(centres)] == sorted(map(sum, centres.values()), reverse=True)
    for station, profile in profiles.items():
        zone, distance = zones[station]
        if profile is None:
            assert (zone, distance) == (None, None)
        else:
            assert math.isclose(distance, math.dist(profile, centres[zone]), abs_tol=1e-6)
            assert all(distance <= 1.01 * math.dist(profile, centre) + 1e-6 for centre in centres.values())
    assert zones == {r.station: (r.zone, r.distance) for r in climate.climate_zones(df, k=4).collect()}


def test_equal_stations_share_a_zone_and_few_stations_are_enough(spark):
    random.seed(1)
    rows = [(f"s{n}", m, 1, 1, 100 * (n // 2) + m, 1.0, 1.0) for n in range(4) for m in range(1, 13)]
    rows += [("gap", m, 1, 1, None if m == 5 else 3, 1.0, 1.0) for m in range(1, 13)]
    zones = {r.station: r.zone for r in climate.climate_zones(table(spark, rows)).collect()}
    assert zones == {"s0": 2, "s1": 2, "s2": 1, "s3": 1, "gap": None}
    assert climate.climate_zones(table(spark, rows[-12:])).collect()[0].zone is None
    assert climate.climate_zones(table(spark, [])).count() == 0


def test_heat_waves_follow_the_calendar(spark):
    hot = [(2, 27), (2, 28), (3, 1), (12, 30), (12, 31), (1, 1), (6, 1), (6, 2), (6, 4), (2, 29), (2, 30)]
    rows = [("a", m, d, h, 860 + h, 1.0, 1.0) for m, d in hot for h in (1, 2)] * 2 + [("a", 6, 3, 1, 859, 1.0, 1.0), ("a", 6, 5, 1, None, 1.0, 1.0)]
    waves = climate.heat_waves(table(spark, rows)).collect()
    assert [tuple(w)[:6] for w in waves] == [("a", 2, 27, 3, 1, 3)] and math.isclose(waves[0].peak_c, (86.2 - 32) * 5 / 9)


def test_elevation_effect_recovers_a_plane(spark):
    places = [("a", 10.0, 0.0), ("b", -20.0, 1000.0), ("c", 40.0, 500.0), ("d", -45.0, 2500.0), ("flat", 3.0, None)]

    def effects(shift, months, chosen=places):
        rows = [(name, month, 1, hour, round(10 * (1.8 * (30 + shift - abs(lat) / 2 - 6 * (m or 0) / 1000) + 32)) + hour, None, lat, 0.0,
                 m if hour else None, "AA", None) for name, lat, m in chosen for month in months for hour in (-9, 0, 9)]
        rows.append(("silent", 1, 1, 1, None, None, 1.0, 1.0, 1.0, "AA", None))
        return {r.month: r for r in climate.elevation_effect(spark.createDataFrame(rows, HOURLY_TEMPS_SCHEMA)).collect()}

    cool, warm = effects(0, [1, 2]), effects(5, [1])
    assert sorted(cool) == [1, 2] and cool[1].stations == 4
    assert all(math.isclose(got, want, abs_tol=1e-6) for got, want in zip(cool[1][2:], (30, -0.5, -6)))
    assert math.isclose(warm[1].base_c - cool[1].base_c, 5, abs_tol=1e-6)
    on_a_line = [("a", 10.1, 100.0), ("b", -20.2, 200.0), ("c", 30.3, 300.0), ("d", 40.4, 400.0)]
    for chosen in (places[:2], on_a_line, [(name, lat, 70.0) for name, lat, _ in places]):
        assert effects(0, [3], chosen)[3][2:] == (None, None, None)


def test_suspect_readings_need_a_spread(spark):
    usual, odd_one = [("a", 1, d, 1, 500 + d % 2, 1.0, 1.0) for d in range(1, 21)], ("a", 1, 21, 1, 100, 1.0, 1.0)
    calm = [("b", 1, d, 1, 333, 1.0, 1.0) for d in range(1, 8)] + [("c", 1, 1, 1, 7, 1.0, 1.0), ("a", 1, 22, 1, None, 1.0, 1.0)]
    found = climate.suspect_readings(table(spark, usual + [odd_one] + calm)).collect()
    assert [(r.station, r.day) for r in found] == [("a", 21)] and math.isclose(found[0].temp_c, (10 - 32) * 5 / 9)
    values = [500 + d % 2 for d in range(1, 21)] + [100]
    mean = sum(values) / 21
    deviation = math.sqrt(sum((v - mean) ** 2 for v in values) / 20)
    assert math.isclose(found[0].sd_c, deviation / 18) and math.isclose(found[0].mean_c, (mean / 10 - 32) * 5 / 9)
    exact = [("a", 1, d, 1, t, 1.0, 1.0) for d, t in enumerate((0, 0, 0, 0, 4), 1)]  # the last lies 3.2 from the mean, variance 3.2
    assert climate.suspect_readings(table(spark, exact), sigmas=3.2 ** 0.5 + 1e-9).count() == 0
    assert climate.suspect_readings(table(spark, exact), sigmas=1.7).count() == 1
