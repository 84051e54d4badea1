"""Career and team-mate jobs on small made-up seasons."""
from kestrel.plans import reports

SCHEMA = "player string, player_id string, season int, team string, games int, goals int, assists int"


def seasons(spark, rows):
    return spark.createDataFrame([(name, name[0].lower(), season, team, 10, goals, 1) for name, season, team, goals in rows], SCHEMA)


def test_traded_seasons_count_once(spark):
    rows = [("Ann", 2001, "TOT", 9), ("Ann", 2001, "X", 4), ("Ann", 2001, "Y", 4), ("Anna", 2003, "X", 9), ("Ann", 2002, "X", 5),
            ("Ann", 2002, "Z", 3), ("Bo", 2001, "TOT", 2)]
    found = {r.player_id: tuple(r)[1:] for r in reports.player_careers(seasons(spark, rows + rows[1:4])).collect()}
    assert found == {"a": ("Anna", 2001, 2003, 3, 3, 40, 26, 4, 30, 2001), "b": ("Bo", 2001, 2001, 1, 0, 10, 2, 1, 3, 2001)}


def test_chains_of_team_mates_have_any_length(spark):
    names = "ABCDEFG"
    rows = [(name, 2000 + i + j, "X", 50 - i) for i, name in enumerate(names) for j in (0, 1)]  # neighbours share one season
    rows += [("Lone", 2001, "Y", 1), ("Traded", 2001, "TOT", 1), ("Lone", 2001, "TOT", 1)]
    steps = {r.player_id: r.steps for r in reports.player_connections(seasons(spark, rows * 2)).collect()}
    assert steps == {name.lower(): i for i, name in enumerate(names)} | {"l": None, "t": None}
    steps = {r.player_id: r.steps for r in reports.player_connections(seasons(spark, rows), "d").collect()}
    assert steps == {name.lower(): abs(i - 3) for i, name in enumerate(names)} | {"l": None, "t": None}
    assert reports.player_connections(seasons(spark, [])).count() == 0
