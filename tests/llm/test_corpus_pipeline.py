import pytest

import corpus_pipeline
from funnelworks.llm.tables import SCHEMAS
from funnelworks.sources.tables import table_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect,
    generate_text,
    make_df,
    add_extra_columns,
)

BENCHMARK_TEXT = generate_text(1, 30)
BLOCK = "\n".join(generate_text(100 + line_number, 6) for line_number in range(30))
CLEAN = {doc_id: generate_text(200 + doc_id, 80) for doc_id in range(10)}
TEXTS = CLEAN | {
    **{doc_id: generate_text(200 + doc_id, 80).upper() for doc_id in range(10, 20)},
    20: "too short",
    21: None,
    22: BLOCK,
    23: BLOCK,
    24: f"{generate_text(2, 200)}\n{BLOCK}",
    25: f"{CLEAN[0]} one more",
    26: f"{generate_text(3, 60)} {BENCHMARK_TEXT}",
}


def make_corpus_df(spark, rows):
    return make_df(
        spark,
        SCHEMAS["documents"],
        [(doc_id, text, None, "s", len(text or "")) for doc_id, text in rows],
    )


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    tables = {
        "documents": make_corpus_df(spark, TEXTS.items()),
        "labels": make_df(
            spark,
            SCHEMAS["labels"],
            [(doc_id, int(doc_id < 10), 0) for doc_id in range(4, 16)],
        ),
        "benchmark": make_df(spark, SCHEMAS["benchmark"], [(1, BENCHMARK_TEXT)]),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(data_dir, name))
    return data_dir


def test_pipeline_applies_all_stages_and_keeps_clean_documents(
    spark, corpus_dir, encoding
):
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    texts = {row.doc_id: encoding.decode(row.ids) for row in rows}
    assert all(row.n_chars == len(texts[row.doc_id]) for row in rows)
    deduplicated_text = texts.pop(24)
    assert texts == CLEAN | {22: BLOCK}
    assert (
        deduplicated_text.startswith(generate_text(2, 200))
        and deduplicated_text.count("\n") < 8
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_tables(spark, corpus_dir, name, stage):
    docs = add_extra_columns(
        make_corpus_df(spark, EDGE_CASE_ROWS), "kept", "component_id", "contaminated"
    )
    result = stage(spark, docs, corpus_dir)
    assert name == "bpe_encoding" or result.dtypes == docs.dtypes
    assert len(collect(result, "doc_id")) == len(EDGE_CASE_ROWS) - {
        "quality_rules": 6,
        "near_duplicates": 1,
    }.get(name, 0)
    assert stage(spark, docs.limit(0), corpus_dir).count() == 0
