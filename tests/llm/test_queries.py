"""Tests for the built-in reports, run against the sample tables."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import coalesce, col, lit, when

from tallyframe.llm import queries
from tallyframe.llm.__main__ import main
from tallyframe.llm.tables import read_corpus_table
from tests.compare import assert_rows_equal
from tests.llm import plain

BASE_LICENSES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


@pytest.fixture(scope="module")
def documents(sample_dir) -> dict[int, dict]:
    rows = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    return {row["doc_id"]: row for row in rows}


def collect_rows_with_documents(query, spark, sample_dir, documents):
    rows = query(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == list(documents)
    return [(row, documents[row.doc_id]) for row in rows]


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "repeated_passage_removal"]
)
def test_reports_match_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(getattr(queries, f"{name.upper()}_SQL"))
        result_df = getattr(queries, name)(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall())


def test_personal_data_spans(spark, sample_dir, documents):
    for row, doc in collect_rows_with_documents(
        queries.personal_data_spans, spark, sample_dir, documents
    ):
        spans = plain.find_base_pii(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        counts = Counter(kind for kind, _, _ in spans)
        assert all(row[f"n_{kind}"] == counts[kind] for kind in queries.BASE_PII_KINDS)


def test_license_findings(spark, sample_dir, documents):
    for row, doc in collect_rows_with_documents(
        queries.license_findings, spark, sample_dir, documents
    ):
        words = plain.tokenize_normalized(doc["text"])
        labels_by_position = {
            start: label
            for phrase, label in BASE_LICENSES.items()
            for start, ngram in enumerate(plain.ngrams(words, phrase.count(" ") + 1))
            if " ".join(ngram) == phrase
        }
        position_bounds = min(labels_by_position, default=None), max(
            labels_by_position, default=None
        )
        assert row[1:6] == (
            len(words),
            len(labels_by_position),
            *position_bounds,
            ",".join(sorted({*labels_by_position.values()})),
        )
        assert {*labels_by_position.values()} <= {
            *row.labels.split(",")
        } and 0 <= row.score <= 1


def test_near_duplicate_classes(spark, sample_dir, documents):
    doc_ids = list(documents)
    pairs = plain.similar_rows([doc["text"] for doc in documents.values()])
    edges = [(doc_ids[a], doc_ids[b]) for a, b in pairs]
    components = plain.components(doc_ids, edges)
    degrees = Counter(node for edge in edges for node in edge)
    expected = [
        (i, min(component), len(component), degrees[i])
        for i, component in components.items()
    ]
    assert edges
    assert_rows_equal(queries.near_duplicate_classes(spark, sample_dir), expected)


def test_source_mix(spark, sample_dir, documents):
    rows = collect_rows_with_documents(queries.source_mix, spark, sample_dir, documents)
    source_sizes = {}
    sampled_sizes = Counter()
    for row, doc in rows:
        assert (
            row["size"] == len(plain.split_on_whitespace(doc["text"])) >= row.taken / 2
        )
        source_sizes[doc["source"]] = source_sizes.get(doc["source"], 0) + row["size"]
        sampled_sizes[doc["source"]] += row.taken
    weights = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(source_sizes))
    }
    targets = plain.allocate_budget(source_sizes, weights, 1.5, 2)
    for row, doc in rows:
        assert row.target == pytest.approx(targets[doc["source"]])
        assert abs(sampled_sizes[doc["source"]] - row.target) <= 0.5


def test_toxicity_is_accurate_on_held_out_labels(spark, large_sample_dir):
    labels_df = read_corpus_table(spark, large_sample_dir, "labels")
    rows = (
        queries.toxicity_scores(spark, large_sample_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    flipped_label = when(queries.is_held_out(col("doc_id")), 1 - col("toxic"))
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    flipped_df = labels_df.withColumn("toxic", coalesce(flipped_label, "toxic"))
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    results = [
        queries.toxicity_scores(spark, str(data_dir))
        for data_dir in (tmp_path, sample_dir)
    ]
    assert_rows_equal(*results)


@pytest.mark.parametrize("report", queries.REPORTS)
@pytest.mark.parametrize("count", [0, 6])
def test_reports_return_one_row_per_edge_case_document(
    spark, table, tmp_path, report, count
):
    # Synthetic text containing invalid UTF-8 bytes.
    invalid_utf8 = b"a@b.cc \xff\xc3 MIT License \xe2\x82 " * 9
    rows = [
        (1, invalid_utf8, "a"),
        (2, invalid_utf8, None),
        (3, invalid_utf8 + b"x", "a"),
        (4, None, None),
    ]
    rows += [(5, b"", "b"), (6, b"\x00", "b")]
    docs_df = table("doc_id bigint, text binary, source string", rows[:count])
    tables = {
        "documents": docs_df.withColumn("text", col("text").cast("string")),
        "labels": table(
            "doc_id bigint, toxic int", [(1, 1), (4, 0), (5, None)][:count]
        ),
        "benchmark": table(
            "item_id bigint, text string", [(1, "mit license"), (2, None)][:count]
        ),
    }
    conflicting_columns = dict.fromkeys(
        ("score", "size", "id", "key", "label", "words"), lit("own")
    )
    for name, df in tables.items():
        df.withColumns(conflicting_columns).write.parquet(f"{tmp_path}/{name}.parquet")
    result_rows = report(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in result_rows) == list(range(1, count + 1))


def test_cli_writes_report(spark, sample_dir, documents, tmp_path, capsys):
    main(["license_findings", sample_dir, f"{tmp_path}/out"])
    assert "base_labels" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(documents)


def test_rejects_table_with_missing_columns(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/labels.parquet")
    with pytest.raises(ValueError, match="lacks the columns"):
        read_corpus_table(spark, str(tmp_path), "labels")
