"""End-to-end pipeline tests on synthetic documents, with a test case injected for each stage."""

import random
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
import terrace.llm
from terrace.plans.inputs import read_input
from terrace.sources.parquet import write_new
from tests.llm.made_up_texts import generate_words, generate_sentences, write_corpus


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(13)
    texts = [generate_sentences(rng, 200) for _ in range(200)]
    benchmark_text = generate_sentences(rng, 30)
    texts[100] = texts[0]
    texts[101] = f"{texts[1]} Nearly."
    texts[102] += f" {benchmark_text}"
    texts[103] += " Write to ana@example.org."
    texts += [" | ".join(generate_words(rng, 100)) for _ in range(40)]
    labels = [(doc_id, 1, 0) for doc_id in range(90)]
    data_dir = write_corpus(
        tmp_path, list(enumerate(texts)), labels, [(1, benchmark_text)]
    )

    docs_df, dropped_ids = (
        read_input(spark, data_dir, "documents").withColumn("spans", F.lit(1)),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = write_new(stage(spark, docs_df, data_dir), str(tmp_path / name))
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids[name] = {
            row.doc_id
            for row in docs_df.join(output_df, "doc_id", "left_anti").collect()
        }
        docs_df = output_df
    assert list(dropped_ids.values()) == [
        set(range(200, 240)),
        {100, 101},
        {102},
        set(),
    ]
    assert (
        docs_df.filter("text LIKE '%[EMAIL].' AND n_chars = length(text)").count() == 1
    )

    mix_df = corpus_pipeline.mix(spark, docs_df, data_dir)
    assert mix_df.select(docs_df.columns).subtract(docs_df).isEmpty()
    assert mix_df.count() == pytest.approx(1.5 * docs_df.count(), abs=2)


@pytest.mark.parametrize("tables", ["odd_corpus", "empty_corpus"])
def test_pipeline_handles_edge_case_and_empty_tables(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    docs_df = read_input(spark, data_dir, "documents")
    mix_df = corpus_pipeline.run(spark, data_dir)
    assert mix_df.columns == [*docs_df.columns, "epoch", "position"]
    assert mix_df.isEmpty() == docs_df.isEmpty()


def test_readme_example_cleans_corpus(spark, sample_tables, tmp_path):
    readme = Path(terrace.llm.__file__).with_name("README.md").read_text()
    docs_df, labels_df = (
        read_input(spark, sample_tables, name) for name in ("documents", "labels")
    )
    namespace = dict(
        spark=spark, docs=docs_df, labels=labels_df, folder=str(tmp_path / "good")
    )
    exec(re.findall(r"```python\n(.*?)```", readme, re.DOTALL)[-1], namespace)
    texts = [row.text for row in namespace["clean"].collect()]
    assert 0.7 * docs_df.count() < len(texts) == len(set(texts)) and "@" not in "".join(
        texts
    )
