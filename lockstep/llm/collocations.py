"""Mine collocations: phrases that occur far more often than the frequencies of their parts predict."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lockstep.llm.documents import materialize
from lockstep.llm.phrases import count_phrases
from lockstep.operators.skew import salted_join
from lockstep.workspace import parallelism

MIN_COUNT = 100
MAX_WORDS = 5
TOP_K = 2_000

_MAX_RANKING_PARTITIONS = 256


def find_collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    nested_percent: int = 100,
    top: int = TOP_K,
) -> DataFrame:
    """Return the ``top`` phrases per language according to ``score_phrases``, with a 1-based ``rank``.

    Candidates are the phrases of 2 to ``max_words`` words that occur at least ``min_count`` times, as
    counted by ``count_phrases``. Score ties are broken by higher frequency, then by UTF-8 byte order.

    A null text is treated as empty and a null language as ``und``. Duplicate rows are all counted, and other
    columns are ignored. Texts are never truncated. Empty input yields no rows.
    """
    scored_df = score_phrases(count_phrases(docs, min_count, max_words), nested_percent)
    # Rank within hash buckets first, so that no single task has to sort all phrases of a language.
    bucket = F.pmod(
        F.xxhash64("phrase"),
        F.lit(min(parallelism(docs.sparkSession), _MAX_RANKING_PARTITIONS)),
    )
    for partition_cols in (["lang", bucket], ["lang"]):
        window = Window.partitionBy(*partition_cols).orderBy(
            F.desc("score"), F.desc("a"), "phrase"
        )
        scored_df = scored_df.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") <= top
        )
    return scored_df.select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def score_phrases(counts_df: DataFrame, nested_percent: int = 100) -> DataFrame:
    """Compute ``a``, ``l``, ``r``, ``n`` and ``score`` for each multi-word phrase from ``count_phrases``.

    ``a`` is the phrase count and ``n`` the total word count. Each split between two words gives parts with counts
    ``l`` and ``r``, and scores ``floor(1000 * a * n / (l * r))`` in exact arithmetic. The minimum score is used,
    with ties going to the leftmost split. A phrase is excluded if it is nested in a longer one that accounts
    for at least ``nested_percent`` percent of its occurrences.
    """
    phrases_df = counts_df.selectExpr(
        "lang", "phrase", "count as a", "size(split(phrase, ' ')) as size"
    ).filter("size > 1")
    # Checking one-word extensions is enough: any longer containing phrase implies one that is at least as frequent.
    subphrases_sql = "explode(array(substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size))) as phrase"
    nested_df = phrases_df.filter("size > 2").selectExpr("lang", subphrases_sql, "a")
    max_parent_counts_df = nested_df.groupBy("lang", "phrase").agg(
        F.expr("max(a) as most")
    )
    splits_df = materialize(
        phrases_df.join(max_parent_counts_df, ["lang", "phrase"], "left")
        .filter(
            f"most is null or 100 * {_cast_to_decimal('most')} < {nested_percent} * {_cast_to_decimal('a')}"
        )
        .selectExpr(
            "lang", "phrase", "a", "size", "explode(sequence(1, size - 1)) as cut"
        )
    )
    part_exprs = {
        "l": "substring_index(phrase, ' ', cut)",
        "r": "substring_index(phrase, ' ', cut - size)",
        "n": "''",
    }
    joined_df = splits_df
    for name, part_expr in part_exprs.items():
        keyed_df, skew_reference_df = (
            df.withColumn("part", F.expr(part_expr)) for df in (joined_df, splits_df)
        )
        part_counts_df = counts_df.selectExpr(
            "lang", "phrase as part", f"count as {name}"
        )
        joined_df = salted_join(
            keyed_df,
            part_counts_df,
            ["lang", "part"],
            ["phrase"],
            like=skew_reference_df,
        )
    score_sql = f"{_cast_to_decimal('a')} * {_cast_to_decimal('n')} * 1000 div ({_cast_to_decimal('l')} * {_cast_to_decimal('r')}) as score"
    min_scores_df = joined_df.groupBy("lang", "phrase", "a", "n").agg(
        F.expr(f"min(struct({score_sql}, cut, l, r)) as at")
    )
    return min_scores_df.select("lang", "phrase", "a", "at.l", "at.r", "n", "at.score")


def _cast_to_decimal(column: str) -> str:
    return f"cast({column} as decimal(19, 0))"
