"""Test the built-in queries and the corpus pipeline on the sample tables against SQL or Python references."""

import hashlib
import math
import re
import zlib
from collections import Counter
from itertools import accumulate, count
from pathlib import Path

import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from lockstep.llm import queries, queries_sql
from lockstep.llm.documents import materialize
from lockstep.llm.minhash import MinHash
from lockstep.workspace import OUTPUT_DIR_KEY, settings
from tests.builders import row_multiset
from tests.llm.corpus import (
    make_documents,
    fold,
    no_documents,
    make_edge_case_documents,
    shingles_of,
    spark_xxhash,
    split_words,
)
from tests.llm.test_jaccard import find_similar_pairs, reference_component_ids
from tests.llm.test_repeats import reference_remove_repeats


@pytest.fixture(scope="module")
def texts(duck):
    return dict(duck.sql("select doc_id, coalesce(text, '') from documents").fetchall())


@pytest.fixture(scope="module")
def labels(duck):
    return dict(
        duck.sql("select doc_id, toxic from labels where toxic is not null").fetchall()
    )


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.find_exact_copies, queries_sql.EXACT_COPIES),
        (queries.group_near_copies, queries_sql.NEAR_COPY_GROUPS),
    ],
    ids=["exact", "near"],
)
def test_duplicate_detection_matches_reference_sql(spark, data_dir, duck, query, sql):
    result = query(spark, data_dir).toArrow()
    expected = duck.sql(sql).to_arrow_table()
    assert (result.column_names, result.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert row_multiset(result) == row_multiset(expected)


def test_document_hash_determines_replication_count_and_order(spark, data_dir, duck):
    docs = duck.sql("select doc_id, text, source from documents").fetchall()
    source_sizes, expected = Counter(source for *_, source in docs), []
    for doc_id, text, source in docs:
        rate = (
            len(docs)
            / math.sqrt(source_sizes[source])
            / sum(map(math.sqrt, source_sizes.values()))
        )
        doc_hash = spark_xxhash((0, 4), (doc_id, 8), *([] if text is None else [text]))
        cdf = accumulate(math.exp(-rate) * rate**k / math.factorial(k) for k in count())
        num_copies = next(
            k
            for k, total in enumerate(cdf)
            if total > (spark_xxhash((doc_hash, 8)) >> 11) / 2**53
        )
        expected += [
            (spark_xxhash((doc_hash, 8), (copy_index + 1, 8)) ^ 2**63, doc_id)
            for copy_index in range(num_copies)
        ]
    mixed = queries.mix_sources(spark, data_dir).collect()
    assert [row.doc_id for row in mixed] == [doc_id for _, doc_id in sorted(expected)]


def test_toxicity_predictions_are_accurate_on_held_out_fold(
    spark, data_dir, texts, labels
):
    rows = queries.score_toxicity(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: assign_fold(doc_id, 4) == 2 for doc_id in texts
    }
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.85 * len(is_correct)


def test_toxicity_precision_and_recall_with_small_training_set(spark, data_dir):
    dataset_dir = str(Path(data_dir).with_name("sf0.01"))
    held_out_df = queries.score_toxicity(spark, dataset_dir).filter("held_out")
    labeled_df = held_out_df.join(
        queries.read_table(spark, dataset_dir, "labels"), "doc_id"
    )
    true_positives, predicted_positives, actual_positives = labeled_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert true_positives >= 0.8 * max(predicted_positives, actual_positives)


def test_likelihood_training_excludes_held_out_fold(spark, data_dir, texts):
    train_tokens = [
        word
        for doc_id, text in texts.items()
        if assign_fold(doc_id, 7) != 2
        for word in [*split_words(text), None]
    ]
    vocabulary = set(train_tokens)
    rows = sorted(queries.score_likelihood(spark, data_dir).collect())
    for row, (doc_id, text) in zip(rows, sorted(texts.items()), strict=True):
        in_vocabulary = [word in vocabulary for word in [*split_words(text), None]]
        assert row[:5] == (
            doc_id,
            assign_fold(doc_id, 7) == 2,
            len(in_vocabulary),
            sum(in_vocabulary),
            len(train_tokens),
        )
        assert row.base_score < 0 and row.score < 0


def test_secret_scan_includes_every_rule_match(spark, data_dir, texts):
    rules = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    rows = sorted(queries.scan_secrets(spark, data_dir).collect())
    for row, (doc_id, text) in zip(rows, sorted(texts.items()), strict=True):
        expected_spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in rules.items()
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        formatted_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in sorted(expected_spans, key=lambda span: span[1])
        ]
        counts = [sum(span[0] == kind for span in expected_spans) for kind in rules]
        assert row[:5] == (doc_id, *counts, sha256(",".join(formatted_spans)))
        assert set(formatted_spans) <= set(row.spans.split(","))


def test_assignment_spans_start_at_keyword_in_output_and_digest(spark, folder):
    # All keys and passwords here are fake test data.
    cases = [
        ("😀 API_Key\" : 'abc.d='", (1, 0, 0), "assign:2:20"),
        (f'token = "{"9f3a" * 6}"', (1, 0, 1), "assign:0:33,hex:9:33"),
        (f"AKIA{'A' * 16}SECRET=abcdef", (1, 1, 0), "access:0:26,assign:20:33"),
        (f"passwd:AKIA{'7' * 24}", (1, 1, 1), "assign:0:35,access:7:35,hex:11:35"),
        ("password = short", (0, 0, 0), ""),
        (None, (0, 0, 0), ""),
    ]
    make_documents(spark, [text for text, _, _ in cases]).write.parquet(
        f"{folder}/documents.parquet"
    )
    for row, (_, counts, expected_spans) in zip(
        sorted(queries.scan_secrets(spark, folder).collect()), cases, strict=True
    ):
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("random:")
            )
            == expected_spans
        )
        assert row[1:5] == (*counts, sha256(expected_spans))


def test_repeated_passage_removal_matches_reference(spark, data_dir, texts):
    expected = [
        (doc_id, size, size - len(kept_bytes), len(spans), sha256(kept_bytes))
        for doc_id, size, spans, kept_bytes in reference_remove_repeats(texts, 100)
    ]
    assert (
        sorted(
            row_multiset(queries.remove_repeated_passages(spark, data_dir)).elements()
        )
        == expected
    )


def test_token_digests_match_tokenizers_library(spark, data_dir, texts):
    tokenizer = tokenizers.Tokenizer.from_file(queries.tokenizer_path(queries.BPE_FILE))
    expected = []
    for doc_id, text in sorted(texts.items()):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(" ".join(map(str, ids))),
                sha256(tokenizer.decode(ids, False)),
            )
        )
    assert (
        sorted(row_multiset(queries.tokenize_documents(spark, data_dir)).elements())
        == expected
    )


def test_each_stage_consumes_previous_stage_output(
    spark, data_dir, folder, texts, labels
):
    with settings(spark, {OUTPUT_DIR_KEY: folder}):
        final_df = corpus_pipeline.run(spark, data_dir)
    [output_dir] = Path(folder).glob("corpus-*")
    results = [*corpus_pipeline.load_stage_results(spark, str(output_dir)).values()][
        :-1
    ] + [final_df]
    non_toxic_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, encoded_ids = (
        sorted(row.doc_id for row in docs.collect()) for docs in results
    )
    assert sum(
        (doc_id in non_toxic_ids) != toxic for doc_id, toxic in labels.items()
    ) >= 0.95 * len(labels)
    assert exact_dedup_ids == sorted(
        {fold(texts[doc_id]): doc_id for doc_id in non_toxic_ids}.values()
    )
    roots = reference_component_ids(
        len(exact_dedup_ids),
        find_similar_pairs([shingles_of(texts[doc_id]) for doc_id in exact_dedup_ids]),
    )
    assert near_dedup_ids == sorted({exact_dedup_ids[root] for root in roots})
    assert (
        set(mixed_ids) < set(near_dedup_ids)
        and len(set(mixed_ids)) < len(mixed_ids)
        and encoded_ids == mixed_ids
    )


def odd_and_huge_documents(spark):
    """Return the edge-case documents with the longest text expanded to several megabytes."""
    return make_edge_case_documents(spark).withColumn(
        "text", F.expr("if(length(text) > 99999, repeat(text, 12), text)")
    )


def test_multi_megabyte_texts_are_fingerprinted_scored_and_scanned(spark, folder):
    docs = odd_and_huge_documents(spark)
    docs.write.parquet(f"{folder}/documents.parquet")
    large_docs = docs.filter("length(text) > 3000000")
    assert len(large_docs.select(MinHash().fingerprint(F.col("text"))).first()[0]) == 16
    scored = (
        queries.score_likelihood(spark, folder)
        .join(large_docs.select("doc_id", "text"), "doc_id")
        .first()
    )
    assert (
        scored.n_tokens == len(split_words(scored.text)) + 1
        and -math.inf < scored.score < 0
    )
    assert row_multiset(
        queries.scan_secrets(spark, folder).select("doc_id", "n_hex")
    ) == row_multiset(docs.select("doc_id", F.lit(0)))


@pytest.mark.parametrize("build", [odd_and_huge_documents, no_documents])
def test_every_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, build):
    docs = build(spark)
    *filters, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filters:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.columns == build(spark).columns
    assert row_multiset(encode(spark, docs, data_dir).select("doc_id")) == row_multiset(
        docs.select("doc_id")
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, data_dir, folder, texts, monkeypatch
):
    calls = []

    def select_ids(_, docs, __):
        calls.append("ids")
        return docs.select("doc_id")

    def fail_once(_, docs, __):
        calls.append("copy")
        return (
            docs.filter("raise_error('a made-up failure') is null")
            if calls.count("copy") == 1
            else docs
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("ids", select_ids), ("copy", fail_once)]
    )
    with pytest.raises(Exception, match="a made-up failure"):
        corpus_pipeline.run(spark, data_dir, folder)
    assert list(corpus_pipeline.load_stage_results(spark, folder)) == ["ids"]
    for _ in range(2):
        assert sorted(
            row.doc_id for row in corpus_pipeline.run(spark, data_dir, folder).collect()
        ) == sorted(texts)
    assert calls == ["ids", "copy", "copy"]
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, f"{folder}/other tables", folder)
