"""End-to-end tests for the corpus CLI commands, with Parquet input and output."""

import json
from pathlib import Path

import pytest

from lockstep.llm import cli
from lockstep.llm.queries import PIECES_FILE, tokenizer_path
from tests.builders import row_multiset, table
from tests.llm.corpus import mutate_text, generate_text

# Synthetic test data, including a fake password and a nonsense word used as a placeholder for toxic language.
TEXTS = [
    generate_text(1, 80),
    generate_text(1, 80),
    mutate_text(generate_text(1, 80), 0, 1),
    "password = hunter2222",
]
TEXTS += [
    f"{generate_text(seed, 20)}{' zorgle' * (seed % 2) * 3}" for seed in range(4, 40)
]


@pytest.fixture
def run(spark, folder, capsys):
    """Provide a CLI runner that returns the JSON report. ``@`` expands to the directory containing ``docs``."""
    rows = [
        (doc_id, text, "web" if doc_id else "books")
        for doc_id, text in enumerate(TEXTS)
    ]
    table(spark, rows, "doc_id bigint, text string, source string").write.parquet(
        f"{folder}/docs"
    )

    def run_command(command, *extra_args, status=0):
        assert (
            cli.main(
                [
                    *(arg.replace("@", f"{folder}/") for arg in command.split()),
                    *extra_args,
                ]
            )
            == status
        )
        return json.loads(capsys.readouterr().out.splitlines()[-1])

    return run_command


@pytest.fixture
def read(spark, folder):
    return lambda name: spark.read.parquet(f"{folder}/{name}")


def test_archive_and_extract_round_trip(run, read, folder):
    pages_df = read("docs").selectExpr(
        "doc_id as page_id", "'http://a.example/' || doc_id as url", "text as html"
    )
    pages_df.write.parquet(f"{folder}/pages")
    pages_df.filter("page_id = 0").write.parquet(f"{folder}/wanted")
    assert run("archive --pages @pages --archive @warc") == {"records": len(TEXTS)}
    assert run("extract --archive @warc --wanted @wanted --output @one") == {"rows": 1}
    assert row_multiset(read("one")) == row_multiset(read("wanted"))


def test_rejects_existing_output_path_before_updating_index(run, folder):
    command = "drop-exact-copies --documents @docs --index @index"
    assert (
        run(f"{command} --delivery monday --output @docs", status=2)["refused"]
        == "FileExistsError"
    )
    assert not Path(folder, "index").exists()
    assert run(f"{command} --delivery monday --output @monday") == {
        "rows": len(TEXTS) - 1
    }
    assert run(f"{command} --delivery tuesday --output @tuesday") == {"rows": 0}


def test_detects_duplicate_documents_and_passages(run, read):
    assert run("drop-near-copies --documents @docs --output @unlike") == {
        "rows": len(TEXTS) - 2
    }
    assert (
        run(
            "group-near-copies --documents @docs --percent 10 --output @groups",
            status=2,
        )["refused"]
        == "ValueError"
    )
    run("fingerprint --documents @docs --bins 64 --output @prints")
    assert (
        read("prints")
        .filter("doc_id in (0, 1, 3)")
        .select("fingerprint")
        .distinct()
        .count()
        == 2
    )
    run("remove-repeats --documents @docs --output @cut")
    assert row_multiset(read("cut").filter("length(kept) = 0").select("doc_id")) == {
        (1,): 1
    }


def test_inference_commands_apply_saved_models(run, read, folder):
    read("docs").selectExpr(
        "doc_id", "int(text like '%zorgle') as toxic"
    ).write.parquet(f"{folder}/labels")
    run("train-toxicity --documents @docs --labels @labels --model @toxicity")
    run("reject-toxic --documents @docs --model @toxicity --output @clean")
    assert row_multiset(read("clean")) == row_multiset(
        read("docs").filter("text not like '%zorgle'")
    )

    run("label-tokens --documents @docs --output @samples")
    run("train-randomness --samples @samples --model @randomness")
    run("scan-secrets --documents @docs --model @toxicity --output @secrets", status=2)
    run("scan-secrets --documents @docs --model @randomness --output @secrets")
    assert row_multiset(read("secrets").selectExpr("doc_id", "inline(spans)")) == {
        (3, "assign", 11, 21): 1
    }

    run(
        "train-language-model --documents @docs --model @language --refits 0 --vocabulary",
        tokenizer_path(PIECES_FILE),
    )
    run("score-likelihood --documents @docs --model @language --output @scores")
    assert read("scores").filter("n_known = n_tokens and score < 0").count() == len(
        TEXTS
    )


def test_mixture_round_trips_through_encode_and_decode(run, read):
    run('mix --documents @docs --weights {"books":1} --output @mixed')
    assert set(row_multiset(read("mixed").select("doc_id"))) == {(0,)}
    run(
        "encode --documents @mixed --output @tokens --tokenizer",
        tokenizer_path("byte_bpe_50k.json"),
    )
    run(
        "decode --tokens @tokens --output @texts --tokenizer",
        tokenizer_path("byte_bpe_50k.json"),
    )
    assert row_multiset(read("texts")) == row_multiset(
        read("mixed").select("doc_id", "text")
    )


def test_writes_spellings_collocations_and_chats(run, read, folder):
    read("docs").selectExpr("*", "'en' as lang").write.parquet(f"{folder}/english")
    read("docs").selectExpr(
        "doc_id div 2 as conv_id", "doc_id as turn", "'user' as role", "text"
    ).write.parquet(f"{folder}/turns")
    assert run(
        "group-spellings --documents @docs --output @spellings --min-count 50"
    ) == {"rows": 1}
    assert run(
        "mine-collocations --documents @english --output @phrases --min-count 30"
    ) == {"rows": 1}
    assert run("format-chats --conversations @turns --output @chats") == {
        "rows": len(TEXTS) // 2
    }
    assert (read("spellings").first().word, read("phrases").first().phrase) == (
        "zorgle",
        "zorgle zorgle",
    )
