"""Tests for the named queries and the corpus pipeline, run against the sample tables."""

import hashlib
import html
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from milepost.limits import BROADCAST_BYTES
from milepost.llm import queries, queries_sql
from milepost.llm.fill_in_middle import InfillConfig
from tests.duck import assert_same_rows
from tests.llm import corpus
from tests.llm.test_fill_in_middle import reference_infill
from tests.llm.test_secret_scan import reference_spans


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def _read_column_by_doc_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


def _sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def test_best_matches_agree_with_reference_sql(spark, data_dir):
    actual = queries.best_matches(spark, data_dir)
    assert assert_same_rows(actual, queries_sql.BEST_MATCHES, data_dir) > 0


def test_toxicity_precision_and_recall_on_held_out_labels(spark, data_root):
    labels = _read_column_by_doc_id(f"{data_root}/sf0.1", "labels", "toxic")
    rows = queries.toxicity_scores(spark, f"{data_root}/sf0.1").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    outcomes = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    tp, fn, fp = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert tp / (tp + fn) > 0.9 and tp / (tp + fp) > 0.9


def test_quality_keeps_good_documents_and_rejects_junk(spark, data_dir):
    labels = _read_column_by_doc_id(data_dir, "labels", "quality")
    keep_by_id = {
        row.doc_id: row.keep
        for row in queries.quality_verdicts(spark, data_dir).collect()
    }
    assert np.mean([keep_by_id[n] for n, is_good in labels.items() if is_good]) > 0.98
    assert (
        np.mean([keep_by_id[n] for n, is_good in labels.items() if not is_good]) < 0.1
    )
    unlabelled_keep_rate = np.mean(
        [keep for n, keep in keep_by_id.items() if n not in labels]
    )
    assert unlabelled_keep_rate == pytest.approx(
        np.mean(list(labels.values())), abs=0.05
    )


def test_secret_findings(spark, data_dir):
    texts = _read_column_by_doc_id(data_dir, "documents", "text")
    rows = queries.secret_findings(spark, data_dir).collect()
    assert len(rows) == len(texts) and any(row.n_assign and row.n_hex for row in rows)
    for row in rows:
        spans = [
            ":".join(map(str, span)) for span in reference_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == _sha256(",".join(spans).encode())
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(spans) <= set(row.spans.split(","))


def test_token_digests(spark, data_dir, byte_bpe):
    expected = []
    for doc_id, text in _read_column_by_doc_id(data_dir, "documents", "text").items():
        ids = np.array(byte_bpe[1].encode(text).ids, "<u4")
        expected.append(
            (doc_id, len(ids), _sha256(ids.tobytes()), _sha256(text.encode()))
        )
    assert sorted(
        map(tuple, queries.token_digests(spark, data_dir).collect())
    ) == sorted(expected)


def test_packing_plan_is_complete_with_low_padding(spark, data_dir, word_bpe):
    expected = []
    for doc_id, text in _read_column_by_doc_id(data_dir, "documents", "text").items():
        ids = np.array([*word_bpe[1].encode(text).ids, 0], "<u4")
        for start in range(0, len(ids), 2048):
            expected.append((doc_id, start, zlib.crc32(ids[start : start + 2048])))
    plan = queries.packing_plan(spark, data_dir).collect()
    assert sorted((row.doc_id, row.start, row.ids_crc32) for row in plan) == sorted(
        expected
    )
    total_capacity = 2048 * len({row.sequence_id for row in plan})
    assert sum(row.length for row in plan) > 0.99 * total_capacity


def test_page_texts_match_article_text_blocks(spark, data_root):
    expected = []
    for page in pq.read_table(f"{data_root}/sf0.1/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(chunk).split())
            for chunk in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    actual = queries.page_texts(spark, f"{data_root}/sf0.1").collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_infill_digests(spark, data_dir):
    expected = []
    for doc_id, text in _read_column_by_doc_id(data_dir, "documents", "text").items():
        count, fim_format, output, *parts = reference_infill(
            doc_id, text, InfillConfig(seed=7)
        )
        sizes = [None if part is None else len(part) for part in parts]
        digests = _sha256(output.encode()), _sha256(text.encode())
        expected.append((doc_id, count, fim_format, *sizes, *digests))
    assert sorted(
        map(tuple, queries.infill_digests(spark, data_dir).collect())
    ) == sorted(expected)


def test_infill_digests_agree_with_reference_sql(spark, data_dir, tmp_path):
    texts = [
        *_read_column_by_doc_id(data_dir, "documents", "text").values(),
        "a<M>b\n",
        "\n\n",
        "a\r\nb\u2028c",
    ]
    texts += [text for _, text in corpus.edge_case_rows()]
    docs = pa.table({"doc_id": range(-5, len(texts) - 5), "text": texts})
    pq.write_table(docs, tmp_path / "documents.parquet")
    actual = queries.infill_digests(spark, str(tmp_path))
    assert assert_same_rows(actual, queries_sql.INFILL_DIGESTS, str(tmp_path)) == len(
        texts
    )


def test_duplicate_classes_match_brute_force_clustering(spark, data_root):
    texts = dict(
        sorted(
            _read_column_by_doc_id(f"{data_root}/sf0.001", "documents", "text").items()
        )
    )
    representatives = corpus.find_cluster_representatives(
        [corpus.word_bag(text) for text in texts.values()]
    )
    actual = sorted(queries.duplicate_classes(spark, f"{data_root}/sf0.001").collect())
    assert [row.class_id for row in actual] == [
        list(texts)[index] for index in representatives
    ]
    assert len(set(representatives)) < len(representatives)


def test_training_matrices_contain_all_token_ids(spark, data_dir, byte_bpe):
    pieces = []
    for row in queries.training_matrices(spark, data_dir).collect():
        ids = np.frombuffer(row.input_ids, row.id_type)
        assert len(ids) == 2048
        segments = np.split(ids[: row.n_tokens], row.cu_seqlens[1:-1])
        pieces += zip(
            row.doc_ids, row.doc_starts, [segment.tolist() for segment in segments]
        )
    texts = sorted(_read_column_by_doc_id(data_dir, "documents", "text").items())
    expected = [
        token for _, text in texts for token in (*byte_bpe[1].encode(text).ids, 50256)
    ]
    assert [token for *_, ids in sorted(pieces) for token in ids] == expected


def test_unique_lines_removes_only_near_duplicates(spark, data_root):
    def count_lines(texts) -> Counter:
        return Counter(
            line.strip() for text in texts for line in text.split("\n") if line.strip()
        )

    input_lines = count_lines(
        _read_column_by_doc_id(f"{data_root}/sf0.001", "documents", "text").values()
    )
    output_lines = count_lines(
        row.text
        for row in queries.unique_lines(spark, f"{data_root}/sf0.001").collect()
    )
    assert output_lines < input_lines and set(output_lines.values()) == {1}
    shingles = {line: corpus.character_set(line) for line in input_lines}
    for line in input_lines.keys() - output_lines.keys():
        candidates = (
            candidate for other, candidate in shingles.items() if other != line
        )
        assert any(
            corpus.jaccard(shingles[line], candidate) >= 0.8 for candidate in candidates
        )


def _run_pipeline_stages(spark, docs, data_dir, output_dir) -> dict[str, list]:
    results, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, data_dir).write.parquet(str(output_dir / name))
        docs = spark.read.parquet(str(output_dir / name))
        results[name] = docs.collect()
    return results


def test_every_pipeline_stage_takes_effect(spark, data_dir, tmp_path):
    texts = _read_column_by_doc_id(data_dir, "documents", "text")
    labels = _read_column_by_doc_id(data_dir, "labels", "quality")
    good_doc_id = max(
        (n for n, quality in labels.items() if quality), key=lambda n: len(texts[n])
    )
    sentences = texts[good_doc_id].replace("\n", " ").split(". ")
    # Synthetic rows: spam, an exact duplicate, one with different line breaks, and a fake password.
    injected_rows = [
        (9001, "BUY!! NOW!! " * 100),
        (9002, texts[good_doc_id]),
        (9003, texts[good_doc_id].replace("\n", " ")),
        (9004, ". ".join(sentences[::-3]) + " password=madeup123"),
    ]
    rows = injected_rows + [
        (n and n % 100 + 9100, text) for n, text in corpus.edge_case_rows()
    ]
    lang = _read_column_by_doc_id(data_dir, "documents", "lang")[good_doc_id]
    extra_docs = corpus.documents(spark, rows).selectExpr("*", f"'{lang}' AS lang")
    docs = queries.documents(spark, data_dir).unionByName(
        extra_docs, allowMissingColumns=True
    )
    results = _run_pipeline_stages(
        spark, corpus.with_conflicting_columns(docs), data_dir, tmp_path
    )

    remaining_ids = [
        {row.doc_id for row in rows} & set(dict(injected_rows))
        for rows in results.values()
    ]
    assert remaining_ids == [{9002, 9003, 9004}, {9003, 9004}, {9004}, {9004}, {9004}]
    cleaned = {row.doc_id: row for row in results["secrets"]}
    assert cleaned[9004].text.endswith("password=<secret>")
    assert all(row.n_chars == len(row.text) for row in cleaned.values())
    assert {row.doc_id for row in results["packing"]} == set(cleaned)
    assert len(cleaned) > 0.65 * len(texts)


def test_line_dedup_drops_near_duplicate_documents_entirely(spark, data_dir):
    rng = random.Random(23)
    original = " \n".join(corpus.prose(rng, 8) for _ in range(60))
    texts = [
        original,
        *(corpus.mutate_text(rng, original, 6) for _ in range(20)),
        corpus.prose(rng, 50),
    ]
    docs = corpus.documents(spark, texts).selectExpr("*", "length(text) AS n_chars")
    deduplicated = corpus_pipeline.dedup_lines(spark, docs, data_dir).collect()
    assert sorted(row[:2] for row in deduplicated) == [(0, original), (21, texts[21])]


@pytest.mark.parametrize(
    "stage, gone",
    [
        ("quality", [0, 1, 2, 8]),
        ("line_dedup", []),
        ("near_dedup", [1, 2, 4, 8]),
        ("secrets", []),
        ("packing", []),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, data_dir, tmp_path, stage, gone):
    labels = pq.read_table(f"{data_dir}/labels.parquet")
    pq.write_table(labels.slice(0, 0), tmp_path / "labels.parquet")
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, corpus.edge_case_rows())
    )
    docs = docs.selectExpr(
        "*", "string(NULL) AS lang", "bigint(NULL) AS n_chars", "1 AS size"
    )
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, str(tmp_path))
    expected = [
        row for index, row in enumerate(corpus.edge_case_rows()) if index not in gone
    ]
    if stage == "packing":
        first_pieces = result.where("piece = 0").collect()
        assert Counter(row.doc_id for row in first_pieces) == Counter(
            row[0] for row in expected
        )
    else:
        assert result.dtypes == docs.dtypes
        assert Counter(row[:2] for row in result.collect()) == Counter(expected)


@pytest.mark.parametrize("query", [queries.toxicity_scores, corpus_pipeline.run])
def test_results_are_unchanged_with_broadcast_disabled(
    spark, set_limit, data_root, query
):
    def run_query() -> list:
        placement_columns = "sequence_id", "offset"
        return sorted(
            query(spark, f"{data_root}/sf0.001").drop(*placement_columns).collect()
        )

    expected = run_query()
    set_limit(BROADCAST_BYTES, 0)
    assert expected and run_query() == expected


def test_pipeline_handles_empty_tables(spark, data_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(f"{data_dir}/{name}").slice(0, 0), tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
