from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from plantlake.llm.queries import BYTE_VOCABULARY
from plantlake.llm.tokenizer import get_vocabulary_path
from plantlake.sources.inputs import get_input_path
from plantlake.sources.literal import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_clashing_columns,
    make_documents_df,
    apply_random_edits,
    prose,
)

BENCHMARK_ITEM = prose(30, "item")

# The password is a dummy value for testing.
PLANTED_DOCUMENTS = {
    1: prose(900, "clean"),
    2: "too short",
    3: prose(100, "spam").replace(" ", "$$$ "),
    4: prose(200, "copied"),
    5: prose(200, "copied"),
    6: apply_random_edits(prose(200, "copied"), 2, 0),
    7: f"{prose(100, 'leak')} {apply_random_edits(BENCHMARK_ITEM, 3, 0)}",
    8: f"{prose(100, 'secret')} password=hunter2hunter2",
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    make_documents_df(
        spark, [(*row, "web") for row in PLANTED_DOCUMENTS.items()]
    ).write.parquet(get_input_path(corpus_dir, "documents"))
    create_local_dataframe(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(get_input_path(corpus_dir, "benchmark"))
    return corpus_dir


def test_packed_tokens_reflect_all_pipeline_stages(spark, data_dir):
    token_ids_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_file(get_vocabulary_path(BYTE_VOCABULARY))
    for chunk in corpus_pipeline.run(spark, data_dir).orderBy("start").collect():
        token_ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert texts == {
        1: PLANTED_DOCUMENTS[1],
        4: PLANTED_DOCUMENTS[4],
        8: PLANTED_DOCUMENTS[8].replace("hunter2hunter2", "[REDACTED]"),
    }


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_rules", 8),
        ("near_duplicates", 13),
        ("decontamination", 15),
        ("secret_scan", 15),
    ],
)
def test_stage_handles_edge_cases_and_preserves_schema(spark, data_dir, name, kept):
    documents = add_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    result = dict(corpus_pipeline.STAGES)[name](spark, documents, data_dir)
    assert result.dtypes == documents.dtypes
    assert len(result.collect()) == kept


def test_packing_handles_edge_cases(spark, data_dir):
    chunks_df = corpus_pipeline.pack(
        spark, add_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS)), data_dir
    )
    assert chunks_df.filter("start = 0").count() == len(EDGE_CASE_ROWS)


def test_masking_recomputes_character_count(spark, data_dir):
    masked = corpus_pipeline.mask_secrets(
        spark, make_documents_df(spark, [(8, PLANTED_DOCUMENTS[8])]), data_dir
    ).first()
    assert masked.n_chars == len(masked.text) != len(PLANTED_DOCUMENTS[8])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, data_dir, name, stage):
    assert stage(spark, make_documents_df(spark, []), data_dir).collect() == []
