"""Tests for the named corpus queries and the pipeline, using sample tables and synthetic cases."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from civiclake.llm import queries
from civiclake.llm.recipe import MIX_FRACTION
from civiclake.llm.tables import (
    DOCUMENT_COLUMNS,
    read_documents,
    read_embeddings,
    read_labels,
)
from civiclake.sources.scratch import materialize
from civiclake.sources.tables import local_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.llm.test_pii import reference_base_spans
from tests.llm.test_vectors import brute_force_neighbours
from tests.support import assert_matches_sql, values


@pytest.mark.parametrize("name", ["minhash_near_duplicates", "repeated_passages"])
def test_query_matches_reference_sql(spark, data_dirs, name):
    result_df = getattr(queries, name)(spark, data_dirs["medium"])
    assert_matches_sql(result_df, data_dirs["medium"], name)


def test_reports_base_spans_without_false_positives_on_texts_with_few_digits(
    spark, data_dirs
):
    texts = dict(
        read_documents(spark, data_dirs["medium"]).select("doc_id", "text").collect()
    )
    for row in queries.personal_data_spans(spark, data_dirs["medium"]).collect():
        text = texts.pop(row.doc_id)
        base_spans = sorted(reference_base_spans(text), key=lambda span: span[1])
        serialized_spans = [":".join(map(str, span)) for span in base_spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(base_spans)
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert sum(map(str.isdigit, text)) > 2 or bool(row.spans) == bool(base_spans)
    assert not texts


def test_quality_is_predicted_for_held_out_documents(spark, data_dirs):
    scores_df = queries.line_quality_scores(spark, data_dirs["medium"]).where(
        "held_out"
    )
    eval_df = scores_df.join(read_labels(spark, data_dirs["medium"]), "doc_id")
    assert np.mean([a == b for a, b in values(eval_df, "predicted", "quality")]) > 0.97


def test_language_is_predicted_for_held_out_documents(spark, data_dirs):
    predictions_df = queries.recurrent_language_id(spark, data_dirs["medium"]).where(
        "held_out"
    )
    eval_df = predictions_df.join(read_documents(spark, data_dirs["medium"]), "doc_id")
    assert np.mean([a == b for a, b in values(eval_df, "lang_pred", "lang")]) > 0.97


def test_neighbour_search_achieves_reported_recall(spark, data_dirs):
    embeddings_df = read_embeddings(spark, data_dirs["medium"])
    vectors = np.array(
        [vector for _, vector in values(embeddings_df, "vec_id", "embedding")]
    )
    actual = queries.learned_partition_neighbours(spark, data_dirs["medium"]).collect()
    pairs = {(row.query_id, row.vec_id) for row in actual}
    ground_truth = brute_force_neighbours(vectors, every=20, k=20)
    recall = np.mean(
        [(query_id, vec_id) in pairs for query_id, _, vec_id, _ in ground_truth]
    )
    assert len(actual) == len(ground_truth) and recall == pytest.approx(
        actual[0].measured_recall
    )
    assert recall >= 0.95


def test_mixture_meets_reported_targets(spark, data_dirs):
    mixed_pdf = queries.raked_mixture(spark, data_dirs["medium"]).toPandas()
    mixed_pdf["share"] = (
        mixed_pdf.probability
        * mixed_pdf.n_tokens
        / (MIX_FRACTION * mixed_pdf.n_tokens.sum())
    )
    for margin in ("source", "lang", "topic"):
        grouped = mixed_pdf.groupby(margin, dropna=False)
        targets = grouped[f"{margin}_target"].first().tolist()
        assert grouped.share.sum().tolist() == pytest.approx(targets, abs=0.003)


def stage_results(spark, docs):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(
            stage(spark, with_conflicting_columns(docs), "unused")
        )
    return results


def test_each_stage_transforms_previous_stage_output(spark):
    languages = ["aa", "aa", "bb"]
    sources = ["web"] * 4 + ["books"]
    rows = [
        (
            key,
            random_text(90, key, languages[key % 3]),
            languages[key % 3],
            sources[key % 5],
        )
        for key in range(150)
    ]
    # The email address is synthetic.
    injected_rows = [
        (200, rows[0][1] + " more", "aa", "web"),
        (201, random_text(90, "mail") + " jo@example.com", None, None),
        (None, random_text(90, "no id"), "aa", "web"),
        rows[1],
    ]
    blank_rows = [
        (300 + key, text, "aa", "web") for key, text in enumerate(EDGE_CASE_TEXTS[:3])
    ]
    filtered_df, deduped_df, redacted_df, mixed_df, packed_df = stage_results(
        spark, documents(spark, rows + injected_rows + blank_rows)
    ).values()

    assert all(
        df.columns == list(DOCUMENT_COLUMNS)
        for df in (filtered_df, deduped_df, redacted_df, mixed_df)
    )
    assert values(filtered_df, "doc_id") == [0, 1, *range(1, 150), 200, 201, None]
    assert values(deduped_df, "doc_id") == [*range(150), 201]
    text = random_text(90, "mail") + " [EMAIL]"
    assert set(values(redacted_df)) - set(values(deduped_df)) == {
        (201, text, "aa", None, len(text))
    }
    assert set(values(mixed_df)) < set(values(redacted_df))
    assert (
        mixed_df.agg(F.avg((F.col("source") == "books").cast("int"))).first()[0] > 0.3
    )
    assert sorted(set(values(packed_df, "doc_id"))) == values(mixed_df, "doc_id")


def test_stages_handle_empty_input_and_edge_case_rows(spark):
    assert all(
        df.isEmpty() for df in stage_results(spark, documents(spark, [])).values()
    )
    edge_case_docs = documents(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), (None, None), *[(9, "a b", "aa", "web")] * 2],
    )
    counts = [
        stage(spark, edge_case_docs, "unused").count()
        for _, stage in corpus_pipeline.STAGES
    ]
    assert counts[:3] == [5, 8, 10] and counts[3] <= 10 <= counts[4]


def test_pipeline_packs_about_half_of_the_sample(spark, data_dirs):
    packed_df = corpus_pipeline.run(spark, data_dirs["small"])
    first_segments_df = packed_df.where("start = 0")
    input_df = read_documents(spark, data_dirs["small"])
    assert 0.3 < first_segments_df.count() / input_df.count() < 0.7
