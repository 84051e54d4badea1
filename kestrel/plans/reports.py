"""People-register and hockey-season reports.

Hockey rows hold one row per player, season and team; a player traded
during a season also has a ``TOT`` row with the season totals.  Lookups of
team names are broadcast after a size check.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.text import swap_case as swap_case_col
from kestrel.operators.relational import extreme_row, join_lookup, ranked_top_k
from kestrel.operators.user_code import add_resource, list_resources, transform_script
from kestrel.session import fresh_name, scratch_path
from kestrel.sources.catalog import create_managed_table, insert_select, list_catalog, run_report, use_database
from kestrel.sources.tables import PEOPLE_SCHEMA, read_table_file

TRADED = "TOT"


def people(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_file(spark, folder, "people")


def player_seasons(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_file(spark, folder, "player_seasons")


# ---------------------------------------------------------------- people

def names_above_height(p: DataFrame, sex: str = "F", cm: int = 170) -> DataFrame:
    """Names of people of ``sex`` (any case) strictly taller than ``cm``."""
    return p.filter((F.lower("sex") == sex.lower()) & (F.col("height") > cm)).select("name")


def names_above_height_job(spark: SparkSession, folder: str) -> DataFrame:
    return names_above_height(people(spark, folder))


NAMES_ABOVE_HEIGHT_SQL = "SELECT name FROM people WHERE lower(sex) = 'f' AND height > 170"


def heaviest_person(p: DataFrame) -> DataFrame:
    """The whole record with the greatest weight; ties by name, height,
    birth date, sex (NULLs last)."""
    order = [F.col("weight").desc(), F.col("name").asc_nulls_last(), F.col("height").asc_nulls_last(),
             F.col("birth_date").asc_nulls_last(), F.col("sex").asc_nulls_last()]
    return extreme_row(p.filter(F.col("weight").isNotNull()), order)


def heaviest_person_job(spark: SparkSession, folder: str) -> DataFrame:
    return heaviest_person(people(spark, folder))


HEAVIEST_PERSON_SQL = """
SELECT * FROM people WHERE weight IS NOT NULL
ORDER BY weight DESC, name NULLS LAST, height NULLS LAST, birth_date NULLS LAST, sex NULLS LAST LIMIT 1
"""


def swap_case(p: DataFrame) -> DataFrame:
    """Each name with the case of its letters inverted."""
    return p.select("name", swap_case_col("name").alias("swapped"))


def swap_case_job(spark: SparkSession, folder: str) -> DataFrame:
    return swap_case(people(spark, folder))


SWAP_CASE_SQL = """
SELECT name, list_aggr(list_transform(string_split(name, ''),
         lambda c: CASE WHEN c = upper(c) THEN lower(c) ELSE upper(c) END), 'string_agg', '') AS swapped
FROM people
"""


def people_register(spark: SparkSession, p: DataFrame, database: str, location: str | None = None,
                    table: str = "people") -> DataFrame:
    """Create ``database`` if absent and switch to it, create a typed managed
    table, append every row and return the table read back."""
    use_database(spark, database, location)
    create_managed_table(spark, f"{database}.{table}", PEOPLE_SCHEMA)
    insert_select(p, f"{database}.{table}")
    return spark.table(f"{database}.{table}")


def people_register_job(spark: SparkSession, folder: str) -> DataFrame:
    """Register the people table in a fresh database; the catalog listing
    (databases, tables, columns) is computed as the job's check."""
    database = fresh_name("register")
    previous = spark.catalog.currentDatabase()
    try:
        out = people_register(spark, people(spark, folder), database, scratch_path(spark, database))
        listed = list_catalog(spark, database, "people")
        if listed.filter(F.col("kind") == "column").count() != len(PEOPLE_SCHEMA.split(", ")):
            raise RuntimeError("people table does not have the declared columns")
        return out
    finally:
        spark.catalog.setCurrentDatabase(previous)


PEOPLE_REGISTER_SQL = "SELECT name, height, weight, sex, birth_date FROM people"


# ---------------------------------------------------------------- hockey

def top_faceoff_players(ps: DataFrame, k: int = 5) -> DataFrame:
    """Most face-off wins over all seasons, ``TOT`` rows ignored."""
    rows = ps.filter((F.col("team") != TRADED) & F.col("faceoff_wins").isNotNull())
    sums = rows.groupBy("player_id").agg(F.max("player").alias("player"),
                                         F.sum("faceoff_wins").cast("long").alias("faceoff_wins"))
    top = ranked_top_k(sums, [F.col("faceoff_wins").desc(), F.col("player_id").asc()], k)
    return top.select("rank", "player_id", "player", "faceoff_wins")


def top_faceoff_players_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_faceoff_players(player_seasons(spark, folder))


TOP_FACEOFF_PLAYERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY sum(faceoff_wins) DESC, player_id) AS INT) AS rank,
       player_id, max(player) AS player, CAST(sum(faceoff_wins) AS BIGINT) AS faceoff_wins
FROM player_seasons WHERE team <> 'TOT' AND faceoff_wins IS NOT NULL
GROUP BY player_id ORDER BY sum(faceoff_wins) DESC, player_id LIMIT 5
"""


def goals_by_trade_status(ps: DataFrame, more_than: int = 20) -> DataFrame:
    """Mean goals of ``TOT`` rows against all other rows, seasons over ``more_than`` games."""
    rows = ps.filter(F.col("games") > more_than)
    return rows.groupBy((F.col("team") == TRADED).alias("traded")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("goals").alias("mean_goals"))


def goals_by_trade_status_job(spark: SparkSession, folder: str) -> DataFrame:
    return goals_by_trade_status(player_seasons(spark, folder))


GOALS_BY_TRADE_STATUS_SQL = """
SELECT team = 'TOT' AS traded, count(*) AS rows, avg(goals) AS mean_goals
FROM player_seasons WHERE games > 20 GROUP BY team = 'TOT'
"""


def shorthanded_goals_by_team(ps: DataFrame, teams: DataFrame) -> DataFrame:
    """Short-handed goals per team without any (player, season) that was traded.

    One scan: goals are summed per player, season and team, a window over the
    few teams of a player's season shows whether it has a totals row, and the
    team names are joined last to the small result.
    """
    seasons = ps.groupBy("player_id", "season", "team").agg(F.sum("goals_sh").alias("goals_sh"))
    traded = F.max(F.col("team") == TRADED).over(Window.partitionBy("player_id", "season"))
    kept = seasons.withColumn("traded", traded).filter(~F.coalesce("traded", F.lit(False)))
    per_team = kept.groupBy("team").agg(F.sum("goals_sh").cast("long").alias("goals_sh"))
    named = join_lookup(per_team, teams.select("team", "team_full"), "team", "inner")
    return named.select("team", "team_full", "goals_sh")


def shorthanded_goals_by_team_job(spark: SparkSession, folder: str) -> DataFrame:
    return shorthanded_goals_by_team(player_seasons(spark, folder), read_table_file(spark, folder, "teams"))


SHORTHANDED_GOALS_BY_TEAM_SQL = """
SELECT p.team, t.team_full, CAST(sum(p.goals_sh) AS BIGINT) AS goals_sh
FROM player_seasons p JOIN teams t ON p.team = t.team
WHERE NOT EXISTS (SELECT 1 FROM player_seasons x
                  WHERE x.team = 'TOT' AND x.player_id = p.player_id AND x.season = p.season)
GROUP BY p.team, t.team_full
"""


# Characters that separate fields and lines on the way to a script, and code points that stand for
# them: Unicode reserves these for internal use, so no name contains them.
SEPARATORS, STAND_INS = "\t\n\r", "\ufdd0\ufdd1\ufdd2"
PREFIX_SCRIPT = os.path.join(os.path.dirname(os.path.dirname(__file__)), "scripts", "first_two_chars.py")


def team_name_prefix_script(spark: SparkSession, teams: DataFrame, script: str = PREFIX_SCRIPT) -> DataFrame:
    """(team, team2): each full name piped through an external script on the
    executors, which keeps its first two characters.

    The script is shipped with ``ADD FILE`` (checked with ``LIST FILES``) and
    runs in the executors' working folder.  The team code travels in front of
    the name, so every output line stays paired with its row; tabs and line
    breaks inside a name travel as other characters and are put back after.
    """
    add_resource(spark, script)
    name = os.path.basename(script)
    shipped = list_resources(spark)
    if shipped.filter(F.col("resource").endswith(name)).limit(1).count() == 0:
        raise RuntimeError(f"{script} was not shipped to the executors")
    sent = teams.select("team", F.translate("team_full", SEPARATORS, STAND_INS).alias("team_full"))
    out = transform_script(sent, ["team", "team_full"], f"python3 {name}", "team string, team2 string")
    return out.select("team", F.translate("team2", STAND_INS, SEPARATORS).alias("team2"))


def team_name_prefix_script_job(spark: SparkSession, folder: str) -> DataFrame:
    return team_name_prefix_script(spark, read_table_file(spark, folder, "teams"))


TEAM_NAME_PREFIX_SCRIPT_SQL = "SELECT team, substr(team_full, 1, 2) AS team2 FROM teams"


# A season's goals and assists are those of its totals row if there is one, else the sums over its teams.
SCORING_REPORT = """
WITH stints AS (
  SELECT player_id, season, team, min(player) AS player, max(goals) AS goals, max(assists) AS assists
  FROM {player_seasons} GROUP BY player_id, season, team),
totals AS (
  SELECT season, player_id, min(player) AS player,
         coalesce(max(CAST(goals AS BIGINT)) FILTER (WHERE team = 'TOT'), sum(goals)) AS goals,
         coalesce(max(CAST(assists AS BIGINT)) FILTER (WHERE team = 'TOT'), sum(assists)) AS assists,
         collect_list(team) FILTER (WHERE team <> 'TOT') AS codes
  FROM stints GROUP BY season, player_id),
ranked AS (
  SELECT *, goals + assists AS points,
         row_number() OVER (PARTITION BY season ORDER BY goals + assists DESC, goals DESC, player_id) AS rank
  FROM totals),
leaders AS (
  SELECT season, rank, player_id, player, goals, points, explode_outer(codes) AS code FROM ranked WHERE rank <= :k)
SELECT season, rank, player_id, player, goals, points, array_sort(collect_list(coalesce(t.team_full, code))) AS team_names
FROM leaders LEFT JOIN {teams} t ON t.team = code
GROUP BY season, rank, player_id, player, goals, points
"""


def season_scoring_leaders(ps: DataFrame, teams: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` top scorers of every season with the full names of their teams."""
    return run_report(ps.sparkSession, SCORING_REPORT, {"player_seasons": ps, "teams": teams}, k=k)


def season_scoring_leaders_job(spark: SparkSession, folder: str) -> DataFrame:
    return season_scoring_leaders(player_seasons(spark, folder), read_table_file(spark, folder, "teams"))


SEASON_SCORING_LEADERS_SQL = """
WITH s AS (SELECT DISTINCT ON (player_id, season, team) * FROM player_seasons),
t AS (SELECT season, player_id, min(player) AS player, bool_or(team = 'TOT') AS traded,
             CAST(sum(goals) FILTER (WHERE team = 'TOT') AS BIGINT) AS g, CAST(sum(assists) FILTER (WHERE team = 'TOT') AS BIGINT) AS a,
             CAST(sum(goals) AS BIGINT) AS goals, CAST(sum(assists) AS BIGINT) AS assists FROM s GROUP BY ALL),
p AS (SELECT season, player_id, player, CASE WHEN traded THEN g ELSE goals END AS goals,
             CASE WHEN traded THEN g + a ELSE goals + assists END AS points FROM t)
SELECT season, CAST(row_number() OVER (PARTITION BY season ORDER BY points DESC, goals DESC, player_id) AS INT) AS rank,
       player_id, player, goals, points,
       coalesce((SELECT list(coalesce(team_full, s.team) ORDER BY coalesce(team_full, s.team)) FROM s LEFT JOIN teams ON teams.team = s.team
        WHERE s.player_id = p.player_id AND s.season = p.season AND s.team <> 'TOT'), []) AS team_names
FROM p QUALIFY rank <= 3
"""


def season_totals(ps: DataFrame) -> DataFrame:
    """One row per player and season: games, goals, assists, name and team codes.

    The totals row of a traded player counts where there is one, otherwise the sum over
    the teams.  Repeated rows count once.
    """
    figures = ["games", "goals", "assists"]
    stints = ps.groupBy("player_id", "season", "team").agg(
        F.min("player").alias("player"), *[F.max(c).cast("long").alias(c) for c in figures])
    is_total = F.col("team") == TRADED
    return stints.groupBy("player_id", "season").agg(
        F.min("player").alias("player"), F.collect_set(F.when(~is_total, F.col("team"))).alias("teams"),
        *[F.coalesce(F.max(F.when(is_total, F.col(c))), F.sum(c)).alias(c) for c in figures])


def player_careers(ps: DataFrame) -> DataFrame:
    """The career record of every player, seasons split between teams counted once."""
    seasons = season_totals(ps).withColumn("points", F.col("goals") + F.col("assists"))
    return seasons.groupBy("player_id").agg(
        F.max_by("player", "season").alias("player"), F.min("season").alias("first_season"), F.max("season").alias("last_season"),
        F.count(F.lit(1)).alias("seasons"), F.size(F.array_distinct(F.flatten(F.collect_list("teams")))).cast("long").alias("teams"),
        *[F.sum(c).alias(c) for c in ("games", "goals", "assists", "points")],
        F.max_by("season", F.struct("points", -F.col("season"))).alias("best_season"))


def player_careers_job(spark: SparkSession, folder: str) -> DataFrame:
    return player_careers(player_seasons(spark, folder))


PLAYER_CAREERS_SQL = """
WITH s AS (SELECT DISTINCT ON (player_id, season, team) * FROM player_seasons),
k AS (SELECT * FROM s WHERE team = 'TOT' OR (player_id, season) NOT IN (SELECT (player_id, season) FROM s WHERE team = 'TOT')),
y AS (SELECT player_id, season, sum(games) AS games, sum(goals) AS goals, sum(assists) AS assists FROM k GROUP BY ALL),
b AS (SELECT DISTINCT ON (player_id) player_id, season AS best_season FROM y ORDER BY player_id, goals + assists DESC, season),
n AS (SELECT DISTINCT ON (player_id) player_id, player FROM s ORDER BY player_id, season DESC, player),
t AS (SELECT player_id, count(DISTINCT team) FILTER (WHERE team <> 'TOT') AS teams FROM s GROUP BY player_id)
SELECT player_id, player, min(season) AS first_season, max(season) AS last_season, count(*) AS seasons, teams,
       CAST(sum(games) AS BIGINT) AS games, CAST(sum(goals) AS BIGINT) AS goals, CAST(sum(assists) AS BIGINT) AS assists,
       CAST(sum(goals + assists) AS BIGINT) AS points, best_season
FROM y JOIN b USING (player_id) JOIN n USING (player_id) JOIN t USING (player_id) GROUP BY player_id, player, teams, best_season
"""


def player_connections(ps: DataFrame, player_id: str | None = None) -> DataFrame:
    """The length of the shortest chain of team-mates from one player to every other.

    Without ``player_id`` the chain starts at the player with the most career points.
    The search goes out step by step from players to their teams of a season and on to
    the players of those, so team-mates are never paired.  Each step is stored, and takes
    up only teams and players that no earlier step has reached.
    """
    spark = ps.sparkSession
    careers = player_careers(ps).select("player_id", "player", "points")
    root = scratch_path(spark, "team-mates")
    ps.where(F.col("team") != TRADED).select("player_id", "season", "team").distinct().write.parquet(f"{root}/squads")
    squads = spark.read.parquet(f"{root}/squads")
    start = (careers.where(F.col("player_id") == player_id) if player_id is not None
             else extreme_row(careers, [F.col("points").desc(), F.col("player_id").asc()]))

    def reached(kind: str, schema: str) -> DataFrame:
        return spark.read.schema(f"{schema}, steps int").parquet(f"{root}/{kind}")

    start.select("player_id").write.parquet(f"{root}/players/steps=0")
    steps, found = 0, True
    while found:
        players = reached("players", "player_id string")
        teams = squads.join(players.where(F.col("steps") == steps), "player_id", "left_semi").select("season", "team").distinct()
        if steps:
            teams = teams.join(reached("teams", "season int, team string"), ["season", "team"], "left_anti")
        teams.write.parquet(f"{root}/teams/steps={steps}")
        new_teams = reached("teams", "season int, team string").where(F.col("steps") == steps)
        steps += 1
        mates = squads.join(new_teams, ["season", "team"], "left_semi").select("player_id").distinct()
        mates.join(players, "player_id", "left_anti").write.parquet(f"{root}/players/steps={steps}")
        found = not reached("players", "player_id string").where(F.col("steps") == steps).isEmpty()
    return careers.join(reached("players", "player_id string"), "player_id", "left").select("player_id", "player", "steps")


def player_connections_job(spark: SparkSession, folder: str) -> DataFrame:
    return player_connections(player_seasons(spark, folder))


PLAYER_CONNECTIONS_SQL = f"""
WITH RECURSIVE c AS ({PLAYER_CAREERS_SQL}),
s AS (SELECT DISTINCT player_id, season, team FROM player_seasons WHERE team <> 'TOT'),
e AS (SELECT DISTINCT a.player_id AS a, b.player_id AS b FROM s a JOIN s b USING (season, team)),
w(player_id, steps) USING KEY (player_id) AS (
  (SELECT player_id, 0 FROM c ORDER BY points DESC, player_id LIMIT 1)
  UNION
  (SELECT e.b, min(w.steps) + 1 FROM w JOIN e ON e.a = w.player_id
   WHERE e.b NOT IN (SELECT player_id FROM recurring.w) GROUP BY e.b))
SELECT player_id, player, CAST(steps AS INT) AS steps FROM c LEFT JOIN w USING (player_id)
"""
