"""Test that replication counts are Poisson-distributed and the shuffled output matches the source weights."""

import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql import functions as F

from lockstep.llm.mixing import poisson_quantile, replicate, compute_sampling_rates
from tests.builders import row_multiset, table
from tests.llm.corpus import no_documents, make_edge_case_documents


@pytest.fixture(scope="module")
def skewed(spark):
    source_expr = (
        "case when id < 9000 then 'web' when id < 9900 then 'books' end as source"
    )
    tokens_expr = "if(id < 9000, 1, 10) as tokens"
    return spark.range(10_000).selectExpr(
        "id as doc_id", "string(id) as text", source_expr, tokens_expr
    )


def test_poisson_quantile_inverts_cdf(spark):
    def reference_quantile(rate, probability):
        pmf = (
            math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in count()
        )
        return (
            next(k for k, total in enumerate(accumulate(pmf)) if total > probability)
            if rate
            else 0
        )

    cases = [
        (rate, p)
        for rate in (0.0, 0.01, 1.0, 3.7, 2000.0)
        for p in (1e-9, 0.2, 0.5, 0.9, 0.999999)
    ]
    result_df = table(spark, cases, "rate double, p double").select(
        poisson_quantile(F.col("rate"), F.col("p"))
    )
    assert [row[0] for row in result_df.collect()] == [
        reference_quantile(*case) for case in cases
    ]


def test_mix_matches_source_weights_and_order_depends_only_on_seed(
    spark, skewed, at_scale
):
    rates = compute_sampling_rates(
        skewed, {"web": 2, "books": 1, None: 1, "absent": 5}, epochs=2
    )
    mixed = replicate(skewed, rates).collect()
    assert Counter(row.source for row in mixed) == pytest.approx(
        {"web": 10_000, "books": 5000, None: 5000}, rel=0.05
    )
    assert Counter(row.source for row in mixed[:2000])["web"] == pytest.approx(
        1000, rel=0.12
    )
    distinct_web_count = len({row.doc_id for row in mixed if row.source == "web"})
    assert distinct_web_count / 9000 == pytest.approx(1 - math.exp(-10 / 9), abs=0.02)
    assert (
        replicate(skewed.repartition(3), rates).collect()
        == mixed
        != replicate(skewed, rates, seed=1).collect()
    )


def test_temperature_sampling_supports_custom_size_column(skewed):
    rates = {
        row.source: row.rate
        for row in compute_sampling_rates(
            skewed, temperature=2, size=F.col("tokens")
        ).collect()
    }
    assert rates == pytest.approx({"web": 19 / 21, "books": 19 / 21, None: 19 / 7})
    with pytest.raises(ValueError):
        compute_sampling_rates(skewed, {"web": -1})


def test_small_source_is_fully_upsampled(spark, skewed):
    rates = table(spark, [("web", 20_000.0)], "source string, rate double")
    assert replicate(
        skewed.filter("doc_id in (0, 9000)"), rates
    ).count() == pytest.approx(20_000, rel=0.03)


def test_edge_case_rows_are_replicated_unchanged(spark):
    docs = make_edge_case_documents(spark)
    mixed_df = replicate(docs, compute_sampling_rates(docs, temperature=1, epochs=12))
    assert mixed_df.columns == docs.columns
    assert set(row_multiset(mixed_df.select(docs.columns[:5]))) == set(
        row_multiset(docs.select(docs.columns[:5]))
    )
    assert (
        replicate(
            no_documents(spark), compute_sampling_rates(no_documents(spark))
        ).count()
        == 0
    )
