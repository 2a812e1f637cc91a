"""Socio-economic groups of devices from the index of their home antenna.

Breaks are exact quantiles of the month's device scores (each residence row
counts), linearly interpolated between order statistics.  A device's group
is 1 + the number of breaks strictly below its score, so bins are closed on
the right, equal scores share a group and groups never fall as scores rise.
Ranking functions such as ``ntile`` would split ties and are not used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobiflow.sources.tables import load_residences

# Probabilities of the cut points of each grouping scheme.
SCHEMES = {"quartile": 4, "quintile": 5}


def attach_home_score(residences: DataFrame, scores: DataFrame) -> DataFrame:
    """Score of each known home: month, device_id, score (repeated rows stay, null scores stay).

    Antenna scores are a fixed-size dimension; the planner broadcasts them
    from their measured size.
    """
    homes = load_residences(residences)
    return (homes.join(scores.select(F.col("id").alias("home_antenna_id"), F.col("valor").alias("score")),
                       "home_antenna_id")
            .select("month", "device_id", "score"))


def _probs(k: int) -> list[float]:
    return [j / k for j in range(1, k)]


def break_arrays(scored: DataFrame, schemes: dict[str, int] = SCHEMES, fail_on_ties: bool = True) -> DataFrame:
    """Per month: one array of breaks per scheme, plus the number of scores used.

    ``percentile`` keeps one counter per distinct score, and distinct scores
    are bounded by the antennas, so exact breaks scale with the device count.
    Equal breaks within a scheme make the job fail, as the groups would be
    ambiguous.
    """
    aggs = [F.percentile("score", _probs(k)).alias(f"{name}_breaks") for name, k in schemes.items()]
    out = scored.groupBy("month").agg(*aggs, F.count("score").alias("n_scores"))
    if fail_on_ties:
        for name in schemes:
            col = F.col(f"{name}_breaks")
            dup = F.size(F.array_distinct(col)) < F.size(col)
            out = out.withColumn(
                f"{name}_breaks",
                F.when(F.coalesce(dup, F.lit(False)),
                       F.raise_error(F.concat(F.lit(f"equal {name} breaks in month "),
                                              F.col("month").cast("string"))).cast("array<double>"))
                .otherwise(col))
    return out


def group_of(score: Column, breaks: Column) -> Column:
    """1 + number of breaks strictly below the score; null score gives null."""
    return F.when(score.isNotNull() & breaks.isNotNull(),
                  (F.size(F.filter(breaks, lambda b: b < score)) + 1).cast("int"))


def quantile_breaks(residences: DataFrame, scores: DataFrame) -> DataFrame:
    """Monthly cut points: one row per (month, k, j) with the break and the number of scores."""
    arrays = break_arrays(attach_home_score(residences, scores), fail_on_ties=False)
    rows = []
    for name, k in SCHEMES.items():
        rows.append(arrays.filter(F.col("n_scores") > 0).select(
            "month", F.lit(k).alias("k"),
            F.posexplode(f"{name}_breaks").alias("pos", "brk"), "n_scores"))
    out = rows[0].unionByName(rows[1])
    return out.select("month", "k", (F.col("pos") + 1).cast("int").alias("j"), "brk", "n_scores")


def build_device_groups(residences: DataFrame, scores: DataFrame) -> DataFrame:
    """month, device_id, score, quartile, quintile for every scored residence row.

    The breaks table has one row per month, a bound fixed by the calendar, so
    it is broadcast back to the device rows without shuffling them.
    """
    scored = attach_home_score(residences, scores)
    breaks = break_arrays(scored)
    return (scored.join(F.broadcast(breaks), "month")
            .select("month", "device_id", "score",
                    group_of(F.col("score"), F.col("quartile_breaks")).alias("quartile"),
                    group_of(F.col("score"), F.col("quintile_breaks")).alias("quintile")))


def approx_device_groups(residences: DataFrame, scores: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles from approximate breaks (rank error within 1/accuracy of the scores).

    For device counts where exact breaks are too costly.  The cut rule is the
    same, so ties still share a group.
    """
    scored = attach_home_score(residences, scores)
    breaks = scored.groupBy("month").agg(
        F.percentile_approx("score", _probs(4), accuracy).alias("quartile_breaks"))
    return (scored.join(F.broadcast(breaks), "month")
            .select("month", "device_id", "score",
                    group_of(F.col("score"), F.col("quartile_breaks")).alias("quartile")))


# Independent statements in DuckDB SQL over tables registered under their own names (tests).

# Common table expressions: scored homes and monthly quartile and quintile groups.
GROUPS_CTES = """
scored AS (
  SELECT r.month, r.ID AS device_id, a.valor AS score
  FROM residences r JOIN antenna_scores a ON a.id = r.home
  WHERE r.home IS NOT NULL AND r.home <> -1),
brk AS (
  SELECT month, quantile_cont(score, [0.25, 0.5, 0.75]) AS q4, quantile_cont(score, [0.2, 0.4, 0.6, 0.8]) AS q5,
         count(*) AS n FROM scored WHERE score IS NOT NULL GROUP BY month),
groups AS (
  SELECT s.month, s.device_id, s.score,
         CAST(CASE WHEN s.score IS NOT NULL THEN 1 + len(list_filter(b.q4, lambda x: x < s.score)) END AS INTEGER)
           AS quartile,
         CAST(CASE WHEN s.score IS NOT NULL THEN 1 + len(list_filter(b.q5, lambda x: x < s.score)) END AS INTEGER)
           AS quintile
  FROM scored s LEFT JOIN brk b USING (month))
"""

# Monthly device groups.
DEVICE_GROUPS_SQL = "WITH " + GROUPS_CTES + "SELECT * FROM groups"

# Scores of known homes.
HOME_SCORES_SQL = "WITH " + GROUPS_CTES + "SELECT * FROM scored"

# Monthly cut points, one row per (month, k, j).
QUANTILE_BREAKS_SQL = "WITH " + GROUPS_CTES + """
SELECT month, 4 AS k, CAST(j AS INTEGER) AS j, q4[j] AS brk, n AS n_scores FROM brk, range(1, 4) t(j)
UNION ALL
SELECT month, 5 AS k, CAST(j AS INTEGER) AS j, q5[j] AS brk, n AS n_scores FROM brk, range(1, 5) t(j)"""
