"""Test the corpus queries and pipeline on a full dataset, and each stage on edge-case rows."""

import hashlib
import html
import re
import struct
import zlib
from collections import Counter

import duckdb
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rollbook.llm import queries, stages
from rollbook.scratch import materialize
from tests.helpers import collect_rows, read_table_rows, collect_values
from tests.llm import brute_force
from tests.llm.made_up import make_documents


@pytest.fixture(scope="module")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(typical_dir):
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(typical_dir, "documents")
    }


def test_similar_documents(spark, typical_dir, texts):
    shingles = {
        doc_id: brute_force.make_shingles(text, 4) for doc_id, text in texts.items()
    }
    component_ids = brute_force.find_connected_components(
        texts, brute_force.find_jaccard_pairs(shingles, 85)
    )
    assert collect_rows(queries.similar_documents(spark, typical_dir)) == Counter(
        (doc_id, len(shingles[doc_id]), component_ids[doc_id]) for doc_id in texts
    )


def test_repeated_passages(spark, typical_dir, texts):
    expected = Counter()
    for (doc_id, text), spans in zip(
        texts.items(), brute_force.repeated_spans(texts.values(), 200)
    ):
        deduped = bytearray(data := text.encode())
        for start, end in reversed(spans):
            del deduped[start:end]
        expected[
            doc_id,
            len(data),
            len(data) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        ] = 1
    assert collect_rows(queries.repeated_passages(spark, typical_dir)) == expected


def test_benchmark_overlap(spark, typical_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{typical_dir}/{name}.parquet'"
            )
        expected = connection.execute(queries.BENCHMARK_OVERLAP_SQL).fetchall()
    assert any(contaminated for *_, contaminated in expected)
    assert collect_rows(queries.benchmark_overlap(spark, typical_dir)) == Counter(
        expected
    )


def test_quality_sample(spark, typical_dir):
    sampled_ids = set(
        collect_values(
            queries.quality_sample(spark, typical_dir).where("kept"), "doc_id"
        )
    )
    labels = read_table_rows(typical_dir, "labels")
    total = Counter((row["quality"], row["toxic"]) for row in labels)
    sampled = Counter(
        (row["quality"], row["toxic"]) for row in labels if row["doc_id"] in sampled_ids
    )
    clean_rate, low_quality_rate, toxic_rate = (
        sampled[label] / total[label] for label in [(1, 0), (0, 0), (1, 1)]
    )
    assert clean_rate >= 0.98 and low_quality_rate <= 0.05 and toxic_rate <= 0.35


def test_token_counts_and_packed_pieces(spark, typical_dir, texts, tokenizer_dir):
    word_tokenizer, byte_tokenizer = (
        Tokenizer.from_file(f"{tokenizer_dir}/{name}")
        for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
    )
    counts, pieces = Counter(), Counter()
    for doc_id, text in texts.items():
        n_tokens = len(word_tokenizer.encode(text, add_special_tokens=False))
        counts[doc_id, len(text.encode()), n_tokens, n_tokens > 2048] = 1
        token_ids = [*byte_tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for index, end in enumerate(reversed(range(len(token_ids), 0, -1024))):
            piece = token_ids[max(end - 1024, 0) : end]
            pieces[
                doc_id,
                index,
                end - len(piece),
                len(piece),
                zlib.crc32(struct.pack(f"<{len(piece)}I", *piece)),
            ] = 1
    assert collect_rows(queries.token_counts(spark, typical_dir)) == counts
    packed = queries.packed_pieces(spark, typical_dir).collect()
    assert Counter(row[:5] for row in packed) == pieces
    assert (
        len({row.sequence_id for row in packed})
        <= 1.01 * sum(row.length for row in packed) / 1024
    )


def test_page_texts(spark, typical_dir):
    expected = Counter()
    for page in read_table_rows(typical_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page["page_id"], page["url"], text, len(text)] = 1
    assert (
        collect_rows(queries.page_texts(spark, typical_dir).drop("n_template_subtrees"))
        == expected
    )


def test_embedding_duplicates(spark, typical_dir):
    rows = [tuple(row.values()) for row in read_table_rows(typical_dir, "embeddings")]
    component_ids = brute_force.find_connected_components(
        [row[0] for row in rows], brute_force.find_cosine_pairs(rows, 0.93)
    )
    assert collect_rows(
        queries.embedding_duplicates(spark, typical_dir), "vec_id", "component_id"
    ) == Counter(component_ids.items())


def test_pipeline_applies_each_stage(spark, small_dir, tokenizer_dir, monkeypatch):
    stage_inputs = []

    def spy_on(stage):
        def run(session, docs, data_dir):
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            assert docs.where("n_chars <> length(text)").isEmpty()
            stage_inputs.append(dict(docs.select("doc_id", "text").collect()))
            return stage(session, docs, data_dir)

        return run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    packed_df = corpus_pipeline.run(spark, small_dir)
    raw, filtered, deduped, trimmed, decontaminated = stage_inputs

    assert filtered.items() < raw.items()
    edges = brute_force.find_jaccard_pairs(
        {
            doc_id: brute_force.make_shingles(text, 5)
            for doc_id, text in filtered.items()
        },
        80,
    )
    assert edges and deduped.keys() == set(
        brute_force.find_connected_components(filtered, edges).values()
    )
    ids_with_repeats = {
        doc_id
        for doc_id, spans in zip(
            deduped, brute_force.repeated_spans(deduped.values(), 200)
        )
        if spans
    }
    assert (
        trimmed.keys() == deduped.keys()
        and {doc_id for doc_id in trimmed if trimmed[doc_id] != deduped[doc_id]}
        == ids_with_repeats
    )
    benchmark_rows = [
        tuple(row.values()) for row in read_table_rows(small_dir, "benchmark")
    ]
    assert decontaminated == {
        doc_id: text
        for doc_id, text in trimmed.items()
        if not brute_force.measure_contamination(text, benchmark_rows, 10)[1]
    }
    assert set(collect_values(packed_df, "doc_id")) == decontaminated.keys()


@pytest.mark.parametrize(
    ("stage", "remaining"),
    [
        (stages.filter_quality, [None, -3, -3, -4]),
        (stages.keep_one_of_each_group, [-1, -2, None, -3, -4]),
        (stages.cut_repeated_passages, [-1, -2, None, -3, -3, -4]),
        (stages.drop_benchmark_leaks, [-1, -2, None, -3, -3, -4]),
        (stages.pack_sequences, [-1, -2, None, -3, -3, *[-4] * 98]),
    ],
)
def test_stages_handle_edge_case_rows_and_empty_tables(
    spark, small_dir, tokenizer_dir, stage, remaining
):
    docs = make_documents(
        spark,
        [
            (-1, None),
            (-2, ""),
            (None, "no id"),
            (-3, "twice"),
            (-3, "twice"),
            (-4, " long" * 100_000),
        ],
    )
    result_df = stage(spark, materialize(docs, "documents"), small_dir)
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(remaining)
    assert result_df.columns == docs.columns or stage is stages.pack_sequences
    assert stage(spark, make_documents(spark, []), small_dir).count() == 0
