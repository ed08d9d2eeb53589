"""Rows that once gave wrong results; all texts and pages are made up."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tidemart.llm import decontamination
from tidemart.llm.page_text import main_text
from tidemart.llm.tokens import Encoder, vocabulary


@pytest.mark.parametrize("text", ["a <|ENDOFTEXT|> b", "<|endoftext|>", "x<|EndOfText|>y Z.", "A < | B"])
def test_special_tokens_keep_their_case(text):
    ids = Tokenizer.from_str(vocabulary()).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(Encoder(vocabulary()).encode(text), "<u4").tolist() == ids


@pytest.mark.parametrize("name", ["content has-sidebar", "post comments-open", "no-header", "entry"])
def test_names_of_states_do_not_hide_an_article(name):
    words = "The river rose by two metres during the night and fell again before noon. " * 5
    page = f'<body><div class="sidebar"><p>Menu of links</p></div><div class="{name}"><p>{words}</p><p>{words}</p></div></body>'
    assert main_text(page) == f"{words.strip()}\n{words.strip()}"


def test_items_without_an_id_count_but_are_not_named(spark):
    text = " ".join(f"word{i}" for i in range(20))
    docs = spark.createDataFrame([(1, text), (2, "other")], "doc_id long, text string")
    items = spark.createDataFrame([(None, text), (None, None)], "item_id string, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.benchmark_hits(docs, items).collect()}
    # The word tokens are runs of letters and digits, so every word of the copy is hit.
    assert found == {1: (20, 20, []), 2: (1, 0, [])}


def test_one_row_without_an_id_does_not_remove_others(spark, tmp_path):
    passage, clean = " ".join(f"passage{i}" for i in range(30)), "nothing to see here"
    docs = spark.createDataFrame([(None, passage), (None, clean), (3, clean), (3, passage), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([("a", passage)], "item_id string, text string")
    assert sorted((r.doc_id or 0, r.text) for r in decontamination.drop_contaminated(docs, items).where("text is not null").collect()) == [(0, clean), (3, clean)]
    labelled = [(i, f"you stupid worthless idiot number{i}" if i % 2 else f"a calm walk by river{i}", i % 2) for i in range(10, 90)]
    spark.createDataFrame([(i, toxic) for i, _, toxic in labelled], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = [(i, text) for i, text, _ in labelled] + [(None, "you stupid worthless idiot"), (None, "a calm walk by the river"), (None, None)]
    kept = corpus_pipeline.remove_toxic(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert {r.text for r in kept.where("doc_id is null").collect()} == {"a calm walk by the river", None}
