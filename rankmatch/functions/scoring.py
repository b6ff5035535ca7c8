"""Outcome odds and expected churn of a pairing, and churn likelihood from history.

The odds are seen from player 1: an Elo win chance, a fixed draw chance, a
win-ratio boost when both players have played, streak shifts for both players,
then clamps. Two variants exist. The matcher's second rule for player 2 tests
player 1's last result; the evaluator tests player 2's. Each side's churn is

    loss * (1.2 if last = 0 else 1.0) * (1 + 0.1 * streak) + 0.7 * draw
        - win * (0.6 if last = 2 else 0.8)

Functions here add columns to a DataFrame step by step, so that each
intermediate value is computed once and the whole chain stays in generated code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOSS, TIE, WIN = 0, 1, 2


@dataclass(frozen=True)
class ScoringRules:
    """Constants of the odds and churn model."""

    elo_scale: float = 400.0
    draw: float = 0.05
    ratio_boost: float = 0.1
    own_win_streak: tuple[float, float] = (0.01, -0.005)    # (win shift, loss shift) per game
    own_loss_streak: tuple[float, float] = (-0.005, 0.01)
    opp_win_streak: tuple[float, float] = (-0.01, 0.005)
    opp_loss_streak: tuple[float, float] = (0.01, -0.005)
    win_floor: float = 0.01
    win_ceiling: float = 0.94
    loss_floor: float = 0.01
    churn_after_loss: float = 1.2
    churn_streak: float = 0.1
    churn_draw: float = 0.7
    churn_win_after_win: float = 0.6
    churn_win_otherwise: float = 0.8


RULES = ScoringRules()

MATCHER = "matcher"
EVALUATOR = "evaluator"


def add_outcome_odds(df: DataFrame, p1: dict[str, str], p2: dict[str, str],
                     variant: str = MATCHER, prefix: str = "",
                     rules: ScoringRules = RULES) -> DataFrame:
    """Add ``win``, ``draw`` and ``loss`` columns (with ``prefix``) for player 1.

    ``p1`` and ``p2`` map the keys mmr, won, lost, tied, last, streak to column
    names holding non-null values.
    """
    if variant not in (MATCHER, EVALUATOR):
        raise ValueError(f"unknown variant {variant!r}")
    def c(p: dict[str, str], k: str) -> Column:
        return F.col(p[k])

    w, l = f"{prefix}win", f"{prefix}loss"
    t1 = c(p1, "won") + c(p1, "lost") + c(p1, "tied")
    t2 = c(p2, "won") + c(p2, "lost") + c(p2, "tied")
    elo = F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0),
                                           (c(p2, "mmr").cast("double") - c(p1, "mmr").cast("double"))
                                           / F.lit(rules.elo_scale)))
    # Each step adds a shift to the previous value, which is referenced once, so
    # the collapsed expression grows linearly with the number of steps.
    boost = (c(p1, "won").cast("double") / t1 - c(p2, "won").cast("double") / t2) * F.lit(rules.ratio_boost)
    both_played = (t1 > 0) & (t2 > 0)
    s1 = c(p1, "streak").cast("double")
    s2 = c(p2, "streak").cast("double")
    last1, last2 = c(p1, "last"), c(p2, "last")
    second = (last1 == LOSS) if variant == MATCHER else (last2 == LOSS)
    zero = F.lit(0.0)
    boost_w = F.when(both_played, boost).otherwise(zero)
    own_w = (F.when(last1 == WIN, F.lit(rules.own_win_streak[0]) * s1)
              .when(last1 == LOSS, F.lit(rules.own_loss_streak[0]) * s1).otherwise(zero))
    own_l = (F.when(last1 == WIN, F.lit(rules.own_win_streak[1]) * s1)
              .when(last1 == LOSS, F.lit(rules.own_loss_streak[1]) * s1).otherwise(zero))
    opp_w = (F.when(last2 == WIN, F.lit(rules.opp_win_streak[0]) * s2)
              .when(second, F.lit(rules.opp_loss_streak[0]) * s2).otherwise(zero))
    opp_l = (F.when(last2 == WIN, F.lit(rules.opp_win_streak[1]) * s2)
              .when(second, F.lit(rules.opp_loss_streak[1]) * s2).otherwise(zero))
    win = ((elo + boost_w) + own_w) + opp_w
    loss = (((F.lit(1.0) - elo - F.lit(rules.draw)) - boost_w) + own_l) + opp_l
    return df.withColumns({
        w: F.greatest(F.lit(rules.win_floor), F.least(F.lit(rules.win_ceiling), win)),
        l: F.greatest(F.lit(rules.loss_floor), loss),
        f"{prefix}draw": F.lit(rules.draw),
    })


def expected_churn(win: Column, draw: Column, loss: Column, last: Column, streak: Column,
                   rules: ScoringRules = RULES) -> Column:
    """Expected churn of a player with result code ``last`` and ``streak`` facing these odds."""
    loss_factor = F.when(last == LOSS, F.lit(rules.churn_after_loss)).otherwise(F.lit(1.0))
    streak_factor = F.lit(1.0) + streak.cast("double") * F.lit(rules.churn_streak)
    win_factor = F.when(last == WIN, F.lit(rules.churn_win_after_win)).otherwise(
        F.lit(rules.churn_win_otherwise))
    return loss * loss_factor * streak_factor + draw * F.lit(rules.churn_draw) - win * win_factor


def add_pair_churn(df: DataFrame, p1: dict[str, str], p2: dict[str, str],
                   variant: str = MATCHER, rules: ScoringRules = RULES) -> DataFrame:
    """Add odds plus ``churn1``, ``churn2`` and ``weight`` = churn1 + churn2.

    Player 2 faces ``(1 - win, draw, loss)`` in the matcher and
    ``(1 - loss, draw, 1 - win)`` in the evaluator.
    """
    df = add_outcome_odds(df, p1, p2, variant, rules=rules)
    win, draw, loss = F.col("win"), F.col("draw"), F.col("loss")
    churn1 = expected_churn(win, draw, loss, F.col(p1["last"]), F.col(p1["streak"]), rules)
    if variant == MATCHER:
        churn2 = expected_churn(F.lit(1.0) - win, draw, loss, F.col(p2["last"]), F.col(p2["streak"]), rules)
    else:
        churn2 = expected_churn(F.lit(1.0) - loss, draw, F.lit(1.0) - win,
                                F.col(p2["last"]), F.col(p2["streak"]), rules)
    return (df.withColumns({"churn1": churn1, "churn2": churn2})
              .withColumn("weight", F.col("churn1") + F.col("churn2")))


def side(suffix: str, won="win_count", lost="loss_count", tied="tie_count",
         last="last_game_result", streak="streak", mmr="mmr") -> dict[str, str]:
    """Column names of one side of a flat pair table (``mmr1``, ``win_count1`` ...)."""
    return {"mmr": f"{mmr}{suffix}", "won": f"{won}{suffix}", "lost": f"{lost}{suffix}",
            "tied": f"{tied}{suffix}", "last": f"{last}{suffix}", "streak": f"{streak}{suffix}"}


def churn_likelihood(won: Column, lost: Column, last_game_win: Column) -> Column:
    """History-only churn score: 0.5 with no decided games, else 1 - 0.3 * rate after a
    win and 1 - rate otherwise, where rate = won / (won + lost), ties ignored."""
    decided = won + lost
    rate = won.cast("double") / decided
    return (F.when(decided == 0, F.lit(0.5))
             .when(last_game_win, F.lit(1.0) - F.lit(0.3) * rate)
             .otherwise(F.lit(1.0) - rate))
