"""Every query over tables with nulls and repeated rows; the pipeline's stages."""

import pytest
from corpus_pipeline import STAGES, run

from gridpulse.llm import packing, queries, tokens


@pytest.mark.parametrize("name", ["encoded_documents", "repetition_verdicts", "documents_without_boilerplate", "near_duplicate_groups", "packed_documents", "placed_documents"])
def test_every_document_is_answered(spark, odd_dir, name):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id").distinct()
    found = getattr(queries, name)(spark, odd_dir).select("doc_id").distinct()
    assert found.exceptAll(docs).count() == docs.exceptAll(found).count() == 0


def test_pipeline(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, count = docs.columns, docs.count()
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, odd_dir)
        assert docs.columns == columns
    assert 0 < docs.count() < count
    kept = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    sequences: dict[int, bytes] = {}
    pieces: dict[int, list[tuple[int, bytes]]] = {}
    for row in sorted(run(spark, odd_dir).collect(), key=lambda r: (r.sequence_id, r.offset)):
        assert len(sequences.setdefault(row.sequence_id, b"")) == 4 * row.offset
        sequences[row.sequence_id] += bytes(row.ids)
        pieces.setdefault(row.doc_id, []).append((row.piece, bytes(row.ids)))
    assert max(map(len, sequences.values())) <= 4 * packing.CAPACITY
    codec = tokens.codec(tokens.vocabulary_path(queries.VOCABULARY))
    assert {i: codec.decode(b"".join(ids for _, ids in sorted(own))[:-4]) for i, own in pieces.items()} == kept
