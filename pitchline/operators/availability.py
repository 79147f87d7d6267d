"""Player availability: squad lists matched with squad-page status cards, and its history.

Roster rows come from ``team_players`` feed captures, status cards from
``squad_page`` HTML. A roster player takes the flags of the cards matched at
the best of three tiers, always within one team (and one snapshot when
several are matched at once, via the ``group`` columns).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchline.functions.json import digits_concat, vget
from pitchline.functions.names import ascii_lower, fold_names, last_names, name_initials
from pitchline.operators.dimensions import small_side
from pitchline.operators.pages import SQUAD_CARDS, read_pages, read_squad_cards

ROSTER_COLUMNS = [
    "player_name",
    "player_name_clean",
    "player_shortname",
    "player_shortname_clean",
    "first_initial",
    "position",
    "player_id",
    "team_id",
]
CARD_COLUMNS = [
    "team_id",
    "card_pos",
    "player_name",
    "player_shortname_clean",
    "first_initial",
    "suspension_flag",
    "injury_flag",
]
MATCH_COLUMNS = ["team_id", "player_id", "card_pos", "suspension_flag", "injury_flag"]
HISTORY_COLUMNS = [
    "id",
    "team_id",
    "player_id",
    "player_name",
    "injury_flag",
    "suspension_flag",
    "position",
    "valid_from",
    "valid_to",
]


def supported_tournaments(tournaments: DataFrame, pattern: str = "super league") -> DataFrame:
    """Seasons whose name contains ``pattern``, ignoring case."""
    return tournaments.where(F.lower("name").contains(pattern.lower())).select("id", "name")


def season_lookup(tournaments: DataFrame) -> DataFrame:
    """One id per exact season name: the smallest, with the number of ids sharing the name."""
    return tournaments.groupBy("name").agg(
        F.min("id").alias("season_id"), F.countDistinct("id").alias("n_ids")
    )


def team_dimension(squad_pages: DataFrame, teams: DataFrame) -> DataFrame:
    """Tie each squad page to a team id through the slug in its URL.

    ``teams`` is a dimension of a dozen rows per season with a unique slug; once
    its size is checked it is broadcast, so the page table is not shuffled.
    """
    slug = F.when(
        F.col("url").contains("verein/"), F.regexp_extract("url", r"verein/([^/]*)", 1)
    )
    pages = squad_pages.select("capture_id", slug.alias("slug"), F.col("team_id").alias("request_team_id"))
    dim = teams.select("slug", "team_id").dropDuplicates(["slug"])
    joined = pages.join(small_side(dim), "slug", "left")
    return joined.select(
        "capture_id",
        "slug",
        "team_id",
        "request_team_id",
        F.coalesce(F.col("team_id") == F.col("request_team_id"), F.lit(False)).alias("matches"),
    )


def flatten_roster(team_captures: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """One row per squad-list entry that has a player object, with folded names and the initial."""
    group = list(group)
    entries = team_captures.select(
        *group, "team_id", F.explode(vget(F.col("doc"), "$.players", "array<variant>")).alias("e")
    )
    p = vget(F.col("e"), "$.player", "variant")
    entries = entries.where(p.isNotNull() & ~F.is_variant_null(p))
    e = F.col("e")
    short = vget(e, "$.player.shortName", "string")
    return entries.select(
        *group,
        vget(e, "$.player.name", "string").alias("player_name"),
        fold_names(vget(e, "$.player.name", "string")).alias("player_name_clean"),
        short.alias("player_shortname"),
        fold_names(last_names(short)).alias("player_shortname_clean"),
        name_initials(short).alias("first_initial"),
        vget(e, "$.player.position", "string").alias("position"),
        vget(e, "$.player.id", "bigint").alias("player_id"),
        "team_id",
    )


def name_folding(team_captures: DataFrame) -> DataFrame:
    """Every distinct player name and short name in squad lists, with its folded form."""
    entries = team_captures.select(F.explode(vget(F.col("doc"), "$.players", "array<variant>")).alias("e"))
    names = entries.select(
        F.explode(
            F.array(vget(F.col("e"), "$.player.name", "string"), vget(F.col("e"), "$.player.shortName", "string"))
        ).alias("name")
    ).where(F.col("name").isNotNull()).distinct()
    return names.select("name", fold_names("name").alias("folded"))


def squad_status(squad_pages: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Status cards of squad pages: name, folded surname, raw initial and the two flags."""
    group = list(group)
    read = read_pages(squad_pages, read_squad_cards, SQUAD_CARDS, keep=[*group, "team_id"], name="cards")
    cards = read.select(*group, "team_id", F.inline("cards"))
    return cards.select(
        *group,
        "team_id",
        "card_pos",
        F.col("name").alias("player_name"),
        fold_names(last_names("name")).alias("player_shortname_clean"),
        name_initials("name").alias("first_initial"),
        F.col("red").alias("suspension_flag"),
        F.col("injury").alias("injury_flag"),
    )


def tier_matches(roster: DataFrame, cards: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Every (roster player, card) pair of a team with each tier it satisfies, in one join.

    Tier 1: equal folded surname and equal raw initial. Tier 2: the folded full
    name contains the card surname and a word of it starts with the card
    initial, comparing A-Z without case. Tier 3: equal folded surname. NULL
    never matches.

    The cards of one squad page travel as an array to each player of its team, and
    only the cards that match become rows.
    """
    group = list(group)
    sur = F.col("player_shortname_clean")
    team_cards = cards.where(sur.isNotNull()).groupBy(*group, "team_id").agg(
        F.collect_list(
            F.struct("card_pos", "suspension_flag", "injury_flag", F.col("first_initial").alias("initial"), sur.alias("surname"))
        ).alias("cards")
    )
    players = roster.select(
        *group, "team_id", "player_id", "first_initial", sur.alias("surname"), ascii_lower(F.col("player_name_clean")).alias("full_name")
    ).distinct()
    full_name = F.col("full_name")

    def tiers(card: Column) -> Column:
        initial = ascii_lower(card["initial"])
        same_surname = card["surname"] == F.col("surname")
        starts_word = full_name.contains(F.concat(F.lit(" "), initial)) | (F.substring(full_name, 1, 1) == initial)
        satisfied = F.array(
            F.when(same_surname & (card["initial"] == F.col("first_initial")), 1),
            F.when(full_name.contains(ascii_lower(card["surname"])) & starts_word, 2),
            F.when(same_surname, 3),
        )
        return F.array_compact(satisfied)

    matched = F.transform(
        "cards", lambda c: F.struct(c["card_pos"].alias("card_pos"), c["suspension_flag"].alias("suspension_flag"),
                                    c["injury_flag"].alias("injury_flag"), tiers(c).alias("tiers"))
    )
    pairs = players.join(team_cards, [*group, "team_id"], "inner").select(*group, "team_id", "player_id", F.inline(matched))
    return pairs.select(*group, *MATCH_COLUMNS, F.explode("tiers").alias("tier")).distinct()


def _tier(roster: DataFrame, cards: DataFrame, tier: int, group: Sequence[str]) -> DataFrame:
    group = list(group)
    return tier_matches(roster, cards, group).where(F.col("tier") == tier).select(*group, *MATCH_COLUMNS).distinct()


def match_surname_initial(roster: DataFrame, cards: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Tier one: same team, equal folded surname and equal raw initial (exact comparison)."""
    return _tier(roster, cards, 1, group)


def match_name_contains(roster: DataFrame, cards: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Tier two: the folded full name contains the card surname, and the card initial starts
    one of its words; A-Z compare without case, everything else exactly."""
    return _tier(roster, cards, 2, group)


def match_surname(roster: DataFrame, cards: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Tier three: same team and equal folded surname."""
    return _tier(roster, cards, 3, group)


def player_availability(roster: DataFrame, cards: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Per roster player, the distinct flag pairs of the cards matched at the best tier.

    A player with no match keeps one row with NULL flags and tier. ``ambiguous``
    marks players left with more than one flag pair.
    """
    group = list(group)
    player = [*group, "team_id", "player_id"]
    matched = tier_matches(roster, cards, group)
    best = (
        matched.withColumn("_best", F.min("tier").over(Window.partitionBy(*player)))
        .where(F.col("tier") == F.col("_best"))
        .select(*player, "suspension_flag", "injury_flag", "tier")
        .distinct()
    )
    people = roster.select(*player, "player_name", "position").distinct()
    rows = people.join(best, player, "left").distinct()
    n_rows = F.count(F.lit(1)).over(Window.partitionBy(*player))
    return rows.withColumn("ambiguous", n_rows > 1).select(
        *group,
        "team_id",
        "player_id",
        "player_name",
        "position",
        "suspension_flag",
        "injury_flag",
        F.col("tier").cast("int").alias("tier"),
        "ambiguous",
    )


def history_rows(availability: DataFrame, valid_from: Column, valid_to: Column) -> DataFrame:
    """Availability rows as history rows; ``id`` is the epoch second of ``valid_from`` then the player id."""
    return availability.select(
        digits_concat(F.unix_seconds(valid_from), F.col("player_id")).alias("id"),
        "team_id",
        "player_id",
        "player_name",
        "injury_flag",
        "suspension_flag",
        "position",
        valid_from.alias("valid_from"),
        valid_to.alias("valid_to"),
    )


def close_open_rows(stored: DataFrame, at: Column) -> DataFrame:
    """Stored history with every open row (NULL ``valid_to``) closed at ``at``."""
    return stored.withColumn("valid_to", F.coalesce(F.col("valid_to"), at)).select(*HISTORY_COLUMNS)
