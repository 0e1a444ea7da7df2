"""End-to-end pipeline tests on a synthetic corpus that exercises every stage. The toxic term is a nonsense word."""

from random import Random

import pytest

import corpus_pipeline
from rooftally.sources.folders import CommitLog
from tests.llm.texts import (
    row_multiset,
    replace_random_words,
    generate_text,
    table,
    with_conflicting_columns,
)

DOC_SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint"


def write_tables(spark, data_dir, texts, labels, benchmark_items):
    docs_df = with_conflicting_columns(
        table(
            spark,
            [(doc_id, text, None, len(text or "")) for doc_id, text in texts],
            DOC_SCHEMA,
        )
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, benchmark_items, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return docs_df.columns


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline and return the input columns, the input texts and each stage's output."""
    rng = Random(1)
    data_dir = tmp_path_factory.mktemp("corpus")
    footer = generate_text(rng, 8)
    article = generate_text(rng, 300)
    question = generate_text(rng, 30)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(100)]
    texts = [
        (doc_id, generate_text(rng, 80) + " xylo" * 3 * toxic)
        for doc_id, toxic in labels
    ]
    texts += [(100, f"xylo {generate_text(rng, 40)} xylo xylo")]
    texts += [
        (doc_id, f"{generate_text(rng, 50)}\n{footer}") for doc_id in (110, 111, 112)
    ]
    texts += [
        (120, article),
        (121, replace_random_words(rng, article, 2)),
        (122, article),
        *[(123, generate_text(rng, 60))] * 2,
    ]
    texts += [
        (130, f"{generate_text(rng, 100)} {question}"),
        (131, f"{generate_text(rng, 40_000)} {question}"),
    ]
    texts += [(140, None), (141, ""), (None, generate_text(rng, 20))]
    columns = write_tables(spark, data_dir, texts, labels, [(1, question)])
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    output_paths = {
        name: CommitLog(spark, f"{data_dir}/out/{name}").latest()
        for name, _ in corpus_pipeline.STAGES
    }
    return (
        columns,
        texts,
        {name: spark.read.parquet(path) for name, path in output_paths.items()},
    )


def test_each_stage_removes_only_expected_documents(spark, stages):
    _, texts, stage_outputs = stages
    id_counts = [
        row_multiset(df, "doc_id")
        for df in (table(spark, texts), *stage_outputs.values())
    ]
    removed_ids = [
        sorted(doc_id for (doc_id,) in (before - after).elements())
        for before, after in zip(id_counts, id_counts[1:])
    ]
    assert removed_ids == [list(range(0, 101, 5)), [], [121, 122, 123], [130], []]


def test_stages_preserve_columns_and_propagate_text_changes(stages):
    columns, texts, stage_outputs = stages
    *filtered_dfs, encoded_df = stage_outputs.values()
    assert all(df.columns == columns for df in filtered_dfs)
    for row in encoded_df.collect():
        original = dict(texts)[row.doc_id]
        assert row.text == (
            original.split("\n")[0] if row.doc_id in (110, 111) else original
        )
        assert row.n_chars == (None if row.text is None else len(row.text))
        assert row.n_tokens == len(row.token_ids) and bool(row.n_tokens) == bool(
            row.text
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert not row_multiset(corpus_pipeline.run(spark, str(tmp_path)), "token_ids")
