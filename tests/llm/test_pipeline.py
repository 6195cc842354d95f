"""Test that each pipeline stage processes the output of the previous stage."""

import random

import pytest

import corpus_pipeline
from haulcast.llm.corpus import read_documents, read_labels
from haulcast.session import staged
from tests.llm.corpora import (
    create_documents_df,
    create_empty_documents_df,
    create_edge_case_documents_df,
    random_words,
)
from tests.support import collect_sorted_rows


def collect_stage_results(spark, docs_df, data_dir: str) -> dict:
    results, input_dtypes = {}, docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        results[name] = docs_df = staged(stage(spark, docs_df, data_dir))
    return results


def test_each_stage_applies_its_transformation(spark, small_dir):
    results = collect_stage_results(spark, read_documents(spark, small_dir), small_dir)
    filtered_pdf, line_dedup_pdf, doc_dedup_pdf, mixed_pdf, encoded_pdf = (
        df.toPandas() for df in results.values()
    )

    labels_pdf = read_labels(spark, small_dir).toPandas()
    is_retained = labels_pdf.doc_id.isin(filtered_pdf.doc_id)
    assert (
        is_retained[labels_pdf.toxic == 0].mean() > 0.99
        and is_retained[labels_pdf.toxic == 1].mean() < 0.1
    )

    lines = line_dedup_pdf.text.str.split("\n").explode()
    assert lines[lines.str.contains(r"\w")].is_unique and line_dedup_pdf.n_chars.equals(
        line_dedup_pdf.text.str.len()
    )
    assert len(filtered_pdf) > len(line_dedup_pdf) > 0.85 * len(filtered_pdf)
    for before, after in [(line_dedup_pdf, doc_dedup_pdf), (doc_dedup_pdf, mixed_pdf)]:
        assert set(zip(after.doc_id, after.text)) <= set(
            zip(before.doc_id, before.text)
        )
    assert mixed_pdf.doc_id.duplicated().any() and mixed_pdf.doc_id.nunique() < len(
        doc_dedup_pdf
    )
    assert (
        sorted(encoded_pdf.doc_id) == sorted(mixed_pdf.doc_id)
        and encoded_pdf.round_trips.all()
    )


def test_removes_all_lightly_edited_lines_from_near_duplicate(spark, tiny_dir):
    # The document and its edited copy are synthetic.
    rng = random.Random(11)
    original = [random_words(rng, count) for count in (90, 60, 12, 15, 20, 30, 40, 90)]
    edited = [list(line) for line in original]
    for line in edited[2:]:
        line[rng.randrange(len(line))] = "changed"
    unique_line = random_words(rng, 20)
    texts = [
        "\n".join(map(" ".join, lines)) for lines in (original, [*edited, unique_line])
    ]

    line_dedup_df = corpus_pipeline.drop_repeated_lines(
        spark, create_documents_df(spark, texts), tiny_dir
    )
    doc_dedup_df = corpus_pipeline.drop_near_duplicates(
        spark, staged(line_dedup_df), tiny_dir
    )
    assert collect_sorted_rows(doc_dedup_df) == [
        (0, texts[0]),
        (1, " ".join(unique_line)),
    ]


@pytest.mark.filterwarnings("ignore:The targets")
def test_all_stages_handle_edge_case_rows(spark, tiny_dir):
    results = collect_stage_results(
        spark, create_edge_case_documents_df(spark), tiny_dir
    )
    retained_ids = [
        doc_id
        for (doc_id,) in collect_sorted_rows(results["minhash_near_dedup"], "doc_id")
    ]
    assert retained_ids == [None, None, 1, 2, 3, 4, 4, 6, 8]
    assert results["sentencepiece"].count() == results["mixing"].count() > 0


def test_empty_input_produces_empty_output(spark, tiny_dir, tmp_path):
    create_empty_documents_df(spark).write.parquet(str(tmp_path / "documents.parquet"))
    read_labels(spark, tiny_dir).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_line_dedup_stage_does_not_duplicate_text_column(spark, monkeypatch):
    captured_rows = []
    original_dedup_lines = corpus_pipeline.dedup_lines

    def record_input_and_dedup(docs_df):
        captured_rows.extend(docs_df.toJSON().collect())
        return original_dedup_lines(docs_df)

    monkeypatch.setattr(corpus_pipeline, "dedup_lines", record_input_and_dedup)
    docs_df = create_documents_df(spark, ["one line\n--", "One line\nanother", None])
    result_df = corpus_pipeline.drop_repeated_lines(spark, docs_df, "")
    assert collect_sorted_rows(result_df) == [
        (0, "one line\n--"),
        (1, "another"),
        (2, None),
    ]
    assert "".join(captured_rows).count("another") == 1
