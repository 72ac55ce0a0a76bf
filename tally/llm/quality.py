"""Quality rules: fixed limits, then outliers among documents of the same language and source.

Each document becomes a vector of transformed statistics. For every language and
source, the minimum covariance determinant (MCD) method finds the mean and
covariance of the tightest half of the vectors, so that junk does not shape what
counts as normal, and documents far from it by Mahalanobis distance are rejected.
Everything is DataFrame expressions: quantiles and covariances are aggregates that
combine before the shuffle, and the distance is a Cholesky solve written out by
column, so a source with a third of all documents is as even as any other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import text_statistics
from tally.llm.staging import broadcast_if_small, stage
from tally.sources.tables import read_table

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# The spread that ordinary writing has in each statistic, whatever the group. It
# is added to the estimate, which keeps the covariance of uniform or very small
# groups invertible and their documents safe.
LEAST_SPREAD = {"word_length": 0.10, "symbol_share": 0.03, "duplicate_line_share": 0.10, "repeat_share": 0.15}
FEATURES = tuple(LEAST_SPREAD)

# A row of estimates: 14 numbers and the names of its language and source.
GROUP_BYTES = 400
CORE_SHARE = 0.5
CONCENTRATION_STEPS = 4
# Of normally distributed vectors, one in a million lies further out.
OUTLIER_SHARE = 1e-6


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, and a struct ``m`` of its counts."""
    text = F.col(text_col)
    filled = docs.withColumn(text_col, F.coalesce(text, F.lit("")))
    counted = filled.withColumn("m", text_statistics.count_words(text))
    counts = {
        "n_words": F.col("m.n_words"),
        "word_chars": text_statistics.word_characters(text),
        "n_symbols": text_statistics.symbols(text),
        "n_dup_lines": text_statistics.duplicate_lines(text),
        "n_repeat_words": F.col("m.n_repeat_words"),
    }
    return counted.withColumn("m", F.struct(*[value.alias(name) for name, value in counts.items()])).drop(text_col)


def feature_columns() -> dict[str, Column]:
    """The statistics from struct ``m``, transformed to be roughly symmetric."""
    words = F.greatest(F.col("m.n_words"), F.lit(1))
    letters = F.greatest(F.col("m.word_chars"), F.lit(1))
    return {
        "word_length": F.log(letters / words),
        "symbol_share": F.sqrt(F.col("m.n_symbols") / letters),
        "duplicate_line_share": F.sqrt(F.col("m.n_dup_lines") / words),
        "repeat_share": F.sqrt(F.col("m.n_repeat_words") / words),
    }


def _chi_square_cdf(x: float, degrees: int) -> float:
    """For an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(degrees // 2))


def _chi_square_quantile(share: float, degrees: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi_square_cdf(middle, degrees) < share else (low, middle)
    return low


def _factored(estimates: DataFrame, scale: float) -> DataFrame:
    """Replace each group's covariances by their Cholesky factor."""
    for i, row in enumerate(FEATURES):
        for j, column in enumerate(FEATURES[: i + 1]):
            rest = F.col(f"cov_{i}_{j}") * scale
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            if i == j:
                factor = F.sqrt(F.greatest(rest, F.lit(0.0)) + LEAST_SPREAD[row] ** 2)
            else:
                factor = rest / F.col(f"l_{j}_{j}")
            estimates = estimates.withColumn(f"l_{i}_{j}", factor)
    return estimates.select("group", *[f"mean_{i}" for i in range(len(FEATURES))], *[c for c in estimates.columns if c.startswith("l_")])


def _distance() -> Column:
    """Squared Mahalanobis distance, by forward substitution."""
    solved: list[Column] = []
    for i, name in enumerate(FEATURES):
        rest = F.col(name) - F.col(f"mean_{i}")
        for j, earlier in enumerate(solved):
            rest = rest - F.col(f"l_{i}_{j}") * earlier
        solved.append(rest / F.col(f"l_{i}_{i}"))
    return sum((value * value for value in solved[1:]), solved[0] * solved[0])


def _moments(vectors: DataFrame) -> DataFrame:
    means = [F.avg(name).alias(f"mean_{i}") for i, name in enumerate(FEATURES)]
    pairs = [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]
    return vectors.groupBy("group").agg(*means, *[F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"cov_{i}_{j}") for i, j in pairs])


def _staged(groups: DataFrame, name: str) -> DataFrame:
    return broadcast_if_small(stage(groups, name), GROUP_BYTES)


def estimate(vectors: DataFrame) -> DataFrame:
    """MCD mean and Cholesky factor for each ``group``, from a start at the medians.

    Each concentration step keeps the half of the vectors nearest to the estimate
    and estimates anew from them, which never raises the determinant.
    """
    identity = [F.lit(0.0).alias(f"cov_{i}_{j}") for i in range(len(FEATURES)) for j in range(i + 1)]
    medians = vectors.groupBy("group").agg(
        *[F.percentile_approx(name, 0.5).alias(f"mean_{i}") for i, name in enumerate(FEATURES)]
    )
    current = _staged(_factored(medians.select("*", *identity), 1.0), "quality-start")
    core_radius = _chi_square_quantile(CORE_SHARE, len(FEATURES))
    scale = CORE_SHARE / _chi_square_cdf(core_radius, len(FEATURES) + 2)
    for _ in range(CONCENTRATION_STEPS):
        measured = vectors.join(current, "group").select("group", *FEATURES, _distance().alias("distance"))
        halves = _staged(measured.groupBy("group").agg(F.percentile_approx("distance", CORE_SHARE).alias("limit")), "quality-limits")
        core = measured.join(halves, "group").where(F.col("distance") <= F.col("limit"))
        current = _staged(_factored(_moments(core), scale), "quality-estimates")
    return current


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """One row per document: its id, the counts, ``base_failed``, ``distance`` and ``kept``.

    A document fails the base rules with fewer than 10 words, or with over 20% of
    its words in repeated five-word windows; it then has no distance. The others
    are kept unless they are outliers. Null languages and sources form groups of
    their own; null and empty texts fail; repeated rows are judged alike.
    """
    group = F.to_json(F.struct(F.col(lang_col).alias("lang"), F.col(source_col).alias("source")))
    measured = measure(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), group.alias("group")))
    base_failed = (F.col("m.n_words") < MIN_WORDS) | (
        100 * F.col("m.n_repeat_words") > MAX_REPEAT_PERCENT * F.col("m.n_words")
    )
    rows = stage(measured.withColumns({"base_failed": base_failed, **feature_columns()}), "quality-counts")
    passed = rows.where(~F.col("base_failed"))
    judged = rows.join(estimate(passed), "group", "left")
    distance = F.when(~F.col("base_failed"), F.sqrt(_distance()))
    limit = math.sqrt(_chi_square_quantile(1 - OUTLIER_SHARE, len(FEATURES)))
    return judged.select(
        F.col("id").alias(id_col), "m.*", "base_failed", distance.alias("distance")
    ).withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= limit))


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judge(read_table(spark, folder, "documents"))
