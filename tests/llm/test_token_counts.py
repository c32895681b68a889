import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex
from tokenizers import Tokenizer

from habitlens.errors import InvalidInput
from habitlens.llm import queries
from habitlens.llm.token_counts import TokenCounter, count_tokens
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, documents

TOKENIZER_PATH = queries.get_vocabulary_path("word_bpe_49k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
TOKEN_COUNTER = TokenCounter(Path(TOKENIZER_PATH).read_text(encoding="utf-8"))

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    "aaa",
    "!!!",
    "̸",
]


def count_reference_tokens(texts: list[str | None]) -> list[int]:
    encodings = REFERENCE_TOKENIZER.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [len(encoding) for encoding in encodings]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.text(max_size=6) | st.sampled_from(EDGE_CASE_FRAGMENTS)).map(
            "".join
        ),
        max_size=6,
    )
)
def test_counts_match_reference_for_arbitrary_text(texts):
    assert TOKEN_COUNTER.count(
        pa.array(texts, pa.string())
    ).tolist() == count_reference_tokens(texts)


def test_counts_match_reference_for_every_character_in_common_scripts():
    texts = [f"{c} a{c}b {c}{c}{c} 1{c}'s E{c}" for c in map(chr, range(0x2100))]
    assert TOKEN_COUNTER.count(pa.array(texts)).tolist() == count_reference_tokens(
        texts
    )


def test_repeated_pairs_merge_left_to_right():
    texts = [
        unit * count for unit in ("a", "ha", ".", "é", "😀") for count in range(1, 40)
    ]
    assert TOKEN_COUNTER.count(pa.array(texts)).tolist() == count_reference_tokens(
        texts
    )


@pytest.mark.parametrize(
    "letters", [range(0x61, 0x7B), range(0xE01, 0xE2F), range(0x4E00, 0x6000)]
)
def test_counts_match_reference_for_long_text_without_spaces(letters):
    text = "".join(map(chr, random.Random(1).choices(letters, k=50_000)))
    assert TOKEN_COUNTER.count(pa.array([text])).tolist() == count_reference_tokens(
        [text]
    )


def test_token_counts_query_matches_reference(spark, medium_dir):
    docs = pq.read_table(f"{medium_dir}/documents.parquet").to_pydict()
    expected = [
        (doc_id, len(text.encode()), count, count > 2048)
        for doc_id, text, count in zip(
            docs["doc_id"], docs["text"], count_reference_tokens(docs["text"])
        )
    ]
    result = queries.token_counts(spark, medium_dir)
    assert collect_sorted_rows(result) == sorted(expected)
    assert (
        "Exchange" not in get_physical_plan(result)
        and get_physical_plan(result).count("ArrowEvalPython") == 1
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    result = count_tokens(
        corpora.add_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "n_tokens"),
        TOKENIZER_PATH,
    )
    assert [row.n_tokens for row in result.collect()] == count_reference_tokens(
        [row[1] for row in EDGE_CASE_ROWS]
    )
    corpora.assert_conflicting_columns_preserved(result)
    assert (
        count_tokens(documents(spark, []), TOKENIZER_PATH).select("n_tokens").collect()
        == []
    )


def test_replaces_invalid_utf8_bytes(spark):
    malformed_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    assert [
        count_tokens(malformed_df, TOKENIZER_PATH).select("n_tokens").first()[0]
    ] == count_reference_tokens(["a�b"])


def test_rejects_unsupported_tokenizer_type(spark):
    with pytest.raises(InvalidInput):
        count_tokens(
            documents(spark, []), queries.get_vocabulary_path("byte_bpe_50k.json")
        )
