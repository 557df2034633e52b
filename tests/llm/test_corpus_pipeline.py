"""Test that each pipeline stage applies its transformation and retains clean documents."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallymill.llm.secret_scans import REDACTION
from tallymill.sources.tables import read_table, write_table
from tests.llm.samples import prose


def test_stages_filter_redact_mix_and_pack(
    spark, corpus_dir, documents, tokenizer, tmp_path
):
    docs = read_table(spark, corpus_dir, "documents")
    docs = docs.union(docs.where("doc_id < 5")).selectExpr(
        "*", "7 AS score", "8 AS slot"
    )
    columns, results = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = write_table(stage(spark, docs, corpus_dir), str(tmp_path), name)
        results.append(docs.collect())
    filtered, deduped, redacted, mixed, pieces = results

    clean = {
        n
        for n, row in documents.items()
        if row["lang"] and len(row["text"].split()) >= 20
    }
    assert clean <= {row.doc_id for row in filtered}
    assert all(any(map(str.isalpha, row.text)) for row in filtered)

    assert (
        len({row.text for row in deduped})
        == len(deduped)
        < len({row.text for row in filtered})
    )
    assert len(deduped) > 0.8 * len(filtered)

    assert sorted(row.doc_id for row in redacted) == sorted(
        row.doc_id for row in deduped
    )
    changed = set(redacted) - set(deduped)
    assert changed and all(
        REDACTION in r.text and r.n_chars == len(r.text) for r in changed
    )

    assert set(mixed) < set(redacted) and len(mixed) > 0.8 * len(redacted)
    assert {(row.score, row.slot) for row in mixed} == {(7, 8)}

    packed = Counter()
    for piece in pieces:
        packed[piece.doc_id] += piece.length
    assert packed == {
        row.doc_id: len(tokenizer.library.encode(row.text).ids) + 1 for row in mixed
    }
    mixed_ids = pq.read_table(tmp_path / "source_mix.parquet")["doc_id"].to_pylist()
    positions = {doc_id: n for n, doc_id in enumerate(mixed_ids)}
    sequences = np.unique([piece.sequence_id for piece in pieces], return_inverse=True)[
        1
    ]
    assert (
        np.corrcoef([positions[piece.doc_id] for piece in pieces], sequences)[0, 1]
        > 0.9
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_column_collisions(spark, table, name, stage):
    schema = (
        "doc_id long, text string, lang string, source string, n_chars long, "
        "digest int, row int, findings int, block int, place int"
    )
    texts = {1: None, 2: "", 3: prose(3, 200_000), 4: prose(4, 20)}
    rows = [
        (n, texts[n], "en" if n == 4 else None, None, None, *range(5))
        for n in (*texts, 4)
    ]
    result = stage(spark, table(schema, rows), "").collect()
    if name == "packing":
        assert sorted(piece.doc_id for piece in result if piece.start == 0) == [
            1,
            2,
            3,
            4,
            4,
        ]
    else:
        expected = {"language_id": rows[2:], "near_duplicates": rows[:-1]}.get(
            name, rows
        )
        assert sorted(result) == expected


def test_keeps_texts_with_letters_when_no_language_labels_exist(spark, table, caplog):
    docs = table(
        "doc_id long, text string, lang string", [(1, "é", None), (2, "12", None)]
    )
    assert corpus_pipeline.keep_known_languages(spark, docs, "").collect() == [
        (1, "é", None)
    ]
    assert "No document has a language" in caplog.text


def test_corpus_without_usable_documents_produces_empty_output(spark, table, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    write_table(
        table(schema, [(None,) * 5, (1, "", "en", "a", 0)]), str(tmp_path), "documents"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
