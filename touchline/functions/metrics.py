"""Match points, ratios and labels used by the models and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Countries of the five leagues the competition dimension labels; any other
# league has no country.
LEAGUE_COUNTRIES = {
    "Premier League": "England",
    "La Liga": "Spain",
    "Bundesliga": "Germany",
    "Serie A": "Italy",
    "Ligue 1": "France",
}

# Leagues whose rounds hold nine matches; every other league is counted in
# rounds of ten when matchdays are estimated from load order.
MATCHES_PER_ROUND = {"Bundesliga": 9}
DEFAULT_MATCHES_PER_ROUND = 10

# Goals above xG beyond which a team is labelled as clinical or wasteful.
FINISHING_THRESHOLD = 5


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den, digits: int, scale: int = 1) -> Column:
    """``scale * num / den`` rounded half away from zero; NULL when den is 0.

    The quotient of two integers is the double nearest to the exact value,
    and ``round`` rounds that double's shortest decimal form, so exact ties
    such as 23/40 go away from zero.
    """
    num = _col(num)
    if scale != 1:
        num = num * F.lit(scale)
    return F.round(F.try_divide(num.cast("double"), _col(den).cast("double")), digits)


def product(a, b) -> Column:
    """``a * b`` of two bigints, as a decimal that can't overflow."""
    return _col(a).cast("decimal(19,0)") * _col(b).cast("decimal(19,0)")


def round_half_away(value, digits: int) -> Column:
    return F.round(_col(value).cast("double"), digits)


def side_points(result, side: str) -> Column:
    """3 for a win, 1 for a draw, otherwise 0 (``X`` and NULL included)."""
    win = "H" if side == "home" else "A"
    result = _col(result)
    return (F.when(result == win, F.lit(3))
            .when(result == "D", F.lit(1))
            .otherwise(F.lit(0)))


def league_country(league) -> Column:
    pairs = [F.lit(x) for kv in LEAGUE_COUNTRIES.items() for x in kv]
    return F.try_element_at(F.create_map(*pairs), _col(league))


def matchday(rn, league) -> Column:
    """Estimated round: ``ceil(rn / n)`` with n matches per round."""
    rn, league = _col(rn), _col(league)
    size = F.lit(DEFAULT_MATCHES_PER_ROUND)
    for name, n in MATCHES_PER_ROUND.items():
        size = F.when(league == name, F.lit(n)).otherwise(size)
    return F.ceil(rn.cast("double") / size).cast("int")


def finishing_quality(overperformance) -> Column:
    over = _col(overperformance)
    return (F.when(over > FINISHING_THRESHOLD, F.lit("Clinical finishers"))
            .when(over < -FINISHING_THRESHOLD, F.lit("Wasteful"))
            .otherwise(F.lit("As expected")))
