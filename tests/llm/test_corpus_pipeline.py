from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from smeltery.llm.queries import PACKING_TOKENIZER, tokenizer_path
from tests.llm.support import make_document, make_documents_df, replace_words, prose
from tests.support import create_dataframe


def write_export(spark, export_dir: Path, docs, trusted_ids: range) -> str:
    docs.write.parquet(f"{export_dir}/documents.parquet")
    create_dataframe(
        spark, "doc_id long, quality int", [(n, 1) for n in trusted_ids]
    ).write.parquet(f"{export_dir}/labels.parquet")
    return str(export_dir)


def unpack_documents(packed_df) -> dict[int, str]:
    tokenizer = Tokenizer.from_file(
        tokenizer_path(PACKING_TOKENIZER).removeprefix("file://")
    )
    token_ids_by_doc = defaultdict(list)
    for chunk in packed_df.orderBy("start").collect():
        token_ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    return {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean_docs = [
        make_document(n, prose(n, 120, lang), lang, f"site{n % 4}")
        for n, lang in enumerate(["aa", "bb", "cc"] * 40)
    ]
    shared_passage = prose(500, 60)
    # Each of these documents has a deliberate defect that targets one pipeline stage.
    dirty_docs = [
        make_document(200, " ".join(map(str, range(300)))),
        make_document(201, prose(501, 200).replace(" ", "$$$ ")),
        make_document(202, "kata " * 80),
        make_document(203, clean_docs[0][1]),
        make_document(204, replace_words(clean_docs[3][1], 0, 1)),
        make_document(205, f"{prose(502, 90)} <{shared_passage}>"),
        make_document(206, f"{prose(503, 90)} [{shared_passage}]"),
    ]
    texts = unpack_documents(
        corpus_pipeline.run(
            spark,
            write_export(
                spark,
                tmp_path,
                make_documents_df(spark, clean_docs + dirty_docs),
                range(60),
            ),
        )
    )
    assert texts == {
        **dict(doc[:2] for doc in clean_docs),
        205: dirty_docs[5][1],
        206: f"{prose(503, 90)} []",
    }


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_non_final_stages_preserve_schema_for_edge_case_and_empty_input(
    spark, tmp_path, request, table
):
    input_docs = docs = request.getfixturevalue(table)
    export_dir = write_export(spark, tmp_path, docs, range(1000, 1012))
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        stage(spark, docs, export_dir).write.parquet(f"{export_dir}/{name}")
        docs = spark.read.parquet(f"{export_dir}/{name}")
    expected_ids = {-5, 1006, 1008, 1009, 1010, None} if table == "odd_docs" else set()
    assert {row.doc_id for row in docs.collect()} == expected_ids
