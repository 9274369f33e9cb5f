from collections import Counter

import pytest

import corpus_pipeline
from quayside.sources.tables import read_table, write_table
from tests.llm.support import read_stored_rows
from tests.support import table


def test_pipeline_outputs_deduplicated_mix_with_secrets_redacted(spark, sample_dir):
    mix = corpus_pipeline.run(spark, sample_dir).collect()
    first_epoch_texts = [row.text for row in mix if row.epoch == 0]
    assert (
        len(first_epoch_texts)
        == len(set(first_epoch_texts))
        > 0.6 * len(read_stored_rows(sample_dir, "documents"))
    )
    assert max(Counter(row.doc_id for row in mix).values()) == 2
    combined_text = " ".join(first_epoch_texts).lower()
    assert (
        combined_text.count('token = "')
        == combined_text.count('token = "[secret]"')
        > 0
    )


def test_empty_input_produces_empty_output(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).isEmpty()
