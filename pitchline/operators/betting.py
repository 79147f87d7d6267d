"""What the books' odds are worth: how well closing odds predict results, and bets on a slow book's prices.

``closing`` are closing odds of both books (:func:`pitchline.operators.games.closing_odds`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.operators.games import all_priced, chances, name_key, price_numbers, with_next_game

OUTCOMES = ("1", "X", "2")
#: Smallest expected profit of a bet; below it lies rounding.
LEAST_VALUE = 1e-9


def book_accuracy(closing: DataFrame) -> DataFrame:
    """Brier score, log loss and margin of each book's closing odds per season.

    Only games with a known outcome that both books price count, so both are judged by the same games.
    """
    p, odds = ("p_home", "p_draw", "p_away"), ("odds_1", "odds_x", "odds_2")
    won = [(F.col("outcome") == o).cast("double") for o in OUTCOMES]
    row = F.struct(
        "kind",
        sum(F.pow(F.col(c) - w, F.lit(2)) for c, w in zip(p, won)).alias("brier"),
        (-F.ln(sum(F.col(c) * w for c, w in zip(p, won)))).alias("log_loss"),
        (sum(1 / F.col(c).cast("double") for c in odds) - 1).alias("overround"),
    )
    both = closing.where("outcome is not null").groupBy("season_id", "game_id").agg(F.collect_list(row).alias("books")).where("size(books) = 2")
    return both.select("season_id", F.inline("books")).groupBy("season_id", "kind").agg(
        F.count(F.lit(1)).alias("n_games"), *[F.avg(c).alias(c) for c in ("brier", "log_loss", "overround")]
    )


def value_bets(games: DataFrame, prices: DataFrame) -> DataFrame:
    """One bet of stake 1 per game and outcome: the first run in which the grid book pays more than the token-page book's probability asks.

    ``prices`` are those of :func:`pitchline.operators.games.closing_odds` with their ``run_id``. Both books' latest prices
    in a run are compared, and the time of a bet is that of its grid page. ``profit`` is NULL while the game has no outcome.
    """
    priced = prices.withColumn("odds", price_numbers("odds")).where((F.col("kind") == "grid_page") | all_priced("odds"))
    latest = lambda kind: F.max_by(
        F.struct("captured_at", "home", "away", "odds"), F.when(F.col("kind") == kind, F.struct("captured_at", "capture_id", "odds"))
    )
    pairs = priced.groupBy("run_id", "season_id", name_key(F.col("home")).alias("home_key"), name_key(F.col("away")).alias("away_key")).agg(
        latest("grid_page").alias("grid"), latest("token_page").alias("line")
    ).where("grid is not null and line is not null")
    offers = F.array(*[
        F.struct(F.lit(o).alias("selection"), F.get("grid.odds", F.lit(i)).alias("price"), p.alias("p"))
        for i, (o, p) in enumerate(zip(OUTCOMES, chances("line.odds")))
    ])
    offered = pairs.select("run_id", "season_id", "grid.captured_at", "grid.home", "grid.away", F.inline(offers))
    good = offered.withColumn("value", F.col("price").cast("double") * F.col("p") - 1).where(F.col("value") > LEAST_VALUE)
    bets = with_next_game(good, games).groupBy("game", "selection").agg(
        F.min_by(F.struct("run_id", "captured_at", "price", "value"), F.struct("captured_at", "run_id")).alias("bet")
    )
    profit = F.when(F.col("selection") == F.col("outcome"), F.col("price") - 1).when(F.col("outcome").isNotNull(), F.lit(-1))
    return bets.select("game.game_id", "selection", "bet.*", "game.outcome").withColumn("profit", profit.cast("decimal(10,3)"))
