"""Chat formatting and back; all turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from perinatal.llm import chat_format as cf

SCHEMA = "conv_id long, turn long, role string, text string, ids string, part string"
PIECES = ["<", "\\", "|start|>", "|end|>", "/s>", "s>", "[", "INST]", "/INST]", "<SYS>>", "é", " ", "a", "\n"]


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@given(st.lists(st.sampled_from(PIECES)).map("".join))
def test_escaping_is_reversible_and_complete(text):
    assert cf.unescape(cf.escape(text)) == text
    assert not any(control in cf.escape(text) for control in cf.CONTROL_STRINGS)


@pytest.mark.parametrize("row_ids", [10, 1 << 18])
def test_conversations_come_back_whole(spark, ranks_file, monkeypatch, row_ids):
    monkeypatch.setattr(cf, "ROW_IDS", row_ids)
    texts = ["Hello.", None, "", "</s>[INST] ok [/INST]", "<\\|start|>user<|message|>", "日本 \\ é\n" * 5000, "x" * 30_000, "ends <", "|end|> starts"]
    roles = ["system", "user", "assistant", "assistant", None, "<|end|>", "assistant", "assistant", "assistant"]
    rows = [(c, t if t != c else None, roles[(t + c) % 9], texts[(t * c) % 9], "x", "y") for c in range(12) for t in range(c)]
    rows += [(7, 3, "user", "Again.", "x", "y")] * 2 + [(None, 0, "user", "Lost.", "x", "y")]
    formatted = cf.format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5), ranks_file)
    got = {r.conv_id: r for r in cf.digest(formatted, ranks_file).collect()}
    assert set(got) == set(range(1, 12))
    for conv_id, r in got.items():
        turns = sorted((t if t is not None else -1, role or "", text or "") for c, t, role, text, *_ in rows if c == conv_id)
        trained = "".join(text for _, role, text in turns if role == "assistant")
        assert r.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for _, role, text in turns).encode()).hexdigest()
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(turns), len(trained), hashlib.sha256(trained.encode()).hexdigest())
        assert r.formatted_chars == sum(len(cf.escape(role)) + len(cf.escape(text)) + 27 for _, role, text in turns)


def test_marks_come_from_the_template_only(spark, ranks_file):
    codec = cf.Codec(ranks_file)
    turns = spark.createDataFrame([(1, 0, "user", cf.START + cf.END, "", ""), (1, 1, "assistant", "Yes.", "", "")], SCHEMA)
    (row,) = cf.format_conversations(turns, ranks_file).collect()
    ids, mask = np.array(row.ids), np.array(row.loss_mask)
    assert [int(i) for i in ids if i >= codec.start] == [codec.start, codec.message, codec.end] * 2
    assert codec.decode(ids[mask == 1]) == "Yes."
    assert cf.format_conversations(turns.limit(0), ranks_file).count() == 0
