"""Test that rules return exact spans and the Markov models distinguish unseen random strings from identifiers.

All keys and passwords in this module are fake test data.
"""

import math
import random
import string

import pyarrow as pa
import pytest

from lockstep.llm import secret_scan
from tests.builders import table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    no_documents,
    make_edge_case_documents,
)

WORDS = """account adapter buffer cache client config connection context default element event factory file filter get
handler index input item length list load manager message model name number object output parse path query read request
response result server service session set size state stream string table thread time update user value write""".split()


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    corpus = make_documents(
        spark, [" ".join(rng.choices(WORDS, k=300)) for _ in range(200)] + [None]
    )
    return secret_scan.train(secret_scan.label_samples(corpus, max_documents=150))


def spans(spark, model, texts):
    return [
        [tuple(span) for span in row.spans]
        for row in sorted(model.scan(make_documents(spark, texts)).collect())
    ]


def test_distinguishes_unseen_keys_from_identifiers(model):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits,
        string.hexdigits[:16],
        string.ascii_uppercase + string.digits,
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(20, 40)))
        for _ in range(300)
    ]
    case_styles = [
        "_".join,
        lambda parts: "".join(map(str.title, parts)),
        lambda parts: "_".join(parts).upper(),
    ]
    identifiers = [rng.choice(case_styles)(rng.choices(WORDS, k=4)) for _ in range(300)]
    assert (model.randomness(pa.array(keys)) >= 0.5).mean() > 0.98
    assert (model.randomness(pa.array(identifiers)) >= 0.5).mean() < 0.02


def test_scan_reports_rule_and_model_spans_as_code_point_offsets(spark, model):
    cases = {
        "😀 API_Key\" : 'abc.d='": [("assign", 14, 20)],
        "token=short password=token=abcdef": [("assign", 21, 33)],
        "secret=token: abcdef": [],
        "to\u212aen=abcdef pa\u017f\u017fword=abcdef": [],
        f"AKIA{'A' * 15}.AKIA{'A' * 16}": [("access", 20, 40)],
        f"token = {'9f3a' * 6}": [("assign", 8, 32), ("hex", 8, 32)],
        "Bearer q7ZxK2mVb9RtW4nYp8LcJ3hF== for RequestHandlerFactory": [
            ("random", 7, 33)
        ],
    }
    actual = spans(spark, model, list(cases))
    assert actual[:4] + actual[5:] == [*cases.values()][:4] + [*cases.values()][5:]
    assert [span for span in actual[4] if span[0] != secret_scan.RANDOM_KIND] == [
        ("access", 20, 40)
    ]


def test_untrained_model_scans_edge_case_rows(spark):
    invalid_samples_df = table(
        spark,
        [(None, True), ("x", None), ("", False)],
        "token string, is_random boolean",
    )
    untrained = secret_scan.train(
        secret_scan.label_samples(no_documents(spark)).union(invalid_samples_df)
    )
    assert [
        row.spans for row in untrained.scan(make_edge_case_documents(spark)).collect()
    ] == [[]] * len(EDGE_CASE_ROWS)
    assert spans(spark, untrained, ["x" * 500_000 + " passwd:123456"]) == [
        [("assign", 500_008, 500_014)]
    ]
    assert untrained.scan(no_documents(spark)).count() == 0


def test_randomness_matches_reference_markov_log_likelihood_ratio(spark):
    def get_transitions(token):
        return [
            (f"^^{token}"[pos : pos + 2], character)
            for pos, character in enumerate(token)
        ]

    def estimate_probability(tokens, context, character):
        transitions = [
            transition for token in tokens for transition in get_transitions(token)
        ]
        estimate = 1 / 67
        for order in range(3):
            next_chars = [
                next_char
                for prefix, next_char in transitions
                if prefix.endswith(context[2 - order :])
            ]
            estimate = (next_chars.count(character) + 32 * estimate) / (
                len(next_chars) + 32
            )
        return estimate

    rng = random.Random(1)
    keys = ["".join(rng.choices(string.hexdigits, k=20)) for _ in range(30)]
    samples = [(token, token in keys) for token in keys + WORDS]
    trained = secret_scan.train(
        table(spark, samples, "token string, is_random boolean")
    )
    tokens = ["get_user_name", "9fA3bc01", keys[0], "x"]
    expected = [
        sum(
            math.log(
                estimate_probability(keys, *transition)
                / estimate_probability(WORDS, *transition)
            )
            for transition in get_transitions(token)
        )
        / len(token)
        for token in tokens
    ]
    assert trained.randomness(pa.array(tokens)).tolist() == pytest.approx(
        expected, abs=1e-5
    )
