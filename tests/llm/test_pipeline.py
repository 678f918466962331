"""Test the pipeline on a synthetic corpus with one targeted case per stage."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparison import sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    sort_nulls_last,
    make_edge_case_documents,
    prose,
)
from tillbook.llm.jobs import get_default_tokenizer_path

BENCHMARK_ITEM = prose(700, 30)
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    stage_cases = {
        20: "12 34",
        21: None,
        22: prose(1),
        23: replace_words(prose(2), 60),
        24: f"{prose(24)} {replace_words(BENCHMARK_ITEM, 9)}",
    }
    rows = [
        (n, text, "north")
        for n, text in ({n: prose(n) for n in range(10)} | stage_cases).items()
    ]
    documents(spark, rows, "doc_id BIGINT, text STRING, lang STRING").write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    benchmark_df = documents(
        spark, [(0, BENCHMARK_ITEM), (1, prose(800))], "item_id BIGINT, text STRING"
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, source):
    tokens_df = corpus_pipeline.run(spark, source).selectExpr(
        "doc_id", "n_tokens > 0 AND n_tokens = size(ids)"
    )
    assert sorted_tuples(tokens_df) == [
        (doc_id, True) for doc_id in (0, *range(2, 10), 22)
    ]


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", [(None, None), (1, None), (2, ""), (3, " \n\t")]),
        ("exact_dedup", [(None, None), (1, None), (6, prose(4)), (-(2**63), "word")]),
        ("near_dedup", [(6, prose(4)), (2**63 - 1, "word")]),
        ("decontamination", [(None, BENCHMARK_ITEM)]),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_filters_drop_edge_case_rows_or_keep_them_unchanged(
    spark, source, name, dropped
):
    docs_df = make_edge_case_documents(spark).unionByName(
        documents(spark, [(None, BENCHMARK_ITEM)]), allowMissingColumns=True
    )
    docs_df = docs_df.selectExpr(
        "*", "if(doc_id = 5, NULL, 'north') AS lang", "map('key', 1) AS details"
    )
    filtered_df = STAGES[name](spark, docs_df, source)
    assert filtered_df.dtypes == docs_df.dtypes
    assert sort_nulls_last(
        sorted_tuples(filtered_df.select("doc_id", "text")) + dropped
    ) == sort_nulls_last([*EDGE_CASE_ROWS, (None, BENCHMARK_ITEM)])


def test_language_filter_uses_detected_language_instead_of_label(spark, source):
    rows = [
        (n, prose(n, language=language), language)
        for n, language in enumerate(["north", "south", "east"] * 4)
    ]
    rows += [
        (12, prose(12, language="south"), "north"),
        (13, prose(13), "south"),
        (14, "123", "south"),
    ]
    docs_df = documents(spark, rows, "doc_id BIGINT, text STRING, lang STRING")
    stage = STAGES["language_id"]
    assert sorted_tuples(stage(spark, docs_df, source, ["south"]).select("doc_id")) == [
        (1,),
        (4,),
        (7,),
        (10,),
        (12,),
    ]
    assert stage(spark, docs_df.drop("lang"), source).count() == 14
    with pytest.raises(ValueError, match="labelled as west"):
        corpus_pipeline.run(spark, source, languages=["north", "west"])
    with pytest.raises(ValueError, match="more than 2 different"):
        stage(spark, docs_df, source, max_languages=2)


def test_bpe_stage_encodes_all_edge_case_rows(spark, source):
    tokens_df = STAGES["bpe"](spark, make_edge_case_documents(spark), source).select(
        "doc_id", "ids"
    )
    reference_tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    assert sorted_tuples(tokens_df) == sort_nulls_last(
        (doc_id, reference_tokenizer.encode(text or "").ids)
        for doc_id, text in EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("name", STAGES)
def test_empty_input_returns_no_rows(spark, source, name):
    assert (
        STAGES[name](
            spark,
            documents(spark, [], "doc_id BIGINT, text STRING, lang STRING"),
            source,
        ).collect()
        == []
    )
