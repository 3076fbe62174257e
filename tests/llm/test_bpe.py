"""Tests for BPE encoding and decoding, using the `tokenizers` library as the reference."""

import json
import os
import random
from pathlib import Path

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import table
from tests.compare import sort_rows, rows
from tests.llm.brute_force import sha256
from tests.llm.corpus import make_edge_case_documents, make_edge_case_pairs, read_texts
from voxelmill.llm import bpe, queries

FRAGMENTS = [
    *"'s 't 're 'll 'S ' ’ a the ing É 日本 1 ½ ! -- = <|endoftext|> <| 😀 ÿ".split(),
    *[
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\xa0",
        "\u3000",
        "\x1c",
        "\x85",
        "\u180e",
        "\u0301",
        "\x00",
    ],
]
texts = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
    "".join
)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(texts, max_size=6))
def test_arbitrary_text_matches_reference_and_round_trips(
    tokenizer, library_ids, batch
):
    encoded = tokenizer.encode([text.encode() for text in batch])
    assert encoded.to_pylist() == list(map(library_ids, batch))
    assert tokenizer.decode(encoded) == batch


@pytest.mark.parametrize("length", [127, 128, 129, 3001])
def test_long_pretokens_match_reference(tokenizer, library_ids, length):
    rng = random.Random(length)
    batch = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in ("a", "-", "=-", " ", "0", "ethain", "é日")
    ]
    assert tokenizer.encode([text.encode() for text in batch]).to_pylist() == list(
        map(library_ids, batch)
    )


def test_never_emits_token_unreachable_by_merges(tmp_path):
    spec = json.loads(Path(bpe.default_tokenizer_file()).read_text("utf-8"))
    merges = [
        ["a", "b"],
        ["b", "c"],
        ["a", "bc"],
        ["c", "c"],
        ["ab", "cc"],
        ["cc", "cc"],
    ]
    tokens = [*tokenizers.pre_tokenizers.ByteLevel.alphabet(), *map("".join, merges)]
    spec["model"] |= {
        "vocab": {token: token_id for token_id, token in enumerate(tokens)},
        "merges": merges,
    }
    tokenizer_path = tmp_path / "small.json"
    tokenizer_path.write_text(json.dumps(spec | {"added_tokens": []}))

    rng = random.Random(0)
    reference = tokenizers.Tokenizer.from_file(str(tokenizer_path))
    batch = ["abc", *("".join(rng.choices("abc", k=12)) for _ in range(300))]
    encoded = bpe.Tokenizer(str(tokenizer_path)).encode(
        [text.encode() for text in batch]
    )
    assert encoded.to_pylist() == [reference.encode(text).ids for text in batch]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_sample_corpus_digests_match_reference(spark, small_data_dir, library_ids):
    assert rows(queries.token_round_trip(spark, small_data_dir)) == sorted(
        (
            doc_id,
            len(ids := library_ids(text)),
            sha256(",".join(map(str, ids))),
            sha256(text),
        )
        for doc_id, text in read_texts(small_data_dir).items()
    )


def test_edge_case_documents_round_trip(spark, tokenizer, library_ids):
    encoded_df = bpe.encode(make_edge_case_documents(spark), tokenizer)
    assert rows(encoded_df) == sort_rows(
        (doc_id, library_ids(text)) for doc_id, text in make_edge_case_pairs()
    )
    assert rows(bpe.decode(encoded_df, tokenizer)) == sort_rows(
        (doc_id, text or "") for doc_id, text in make_edge_case_pairs()
    )


def test_decode_handles_invalid_utf8_and_unknown_ids(
    spark, tokenizer, library_tokenizer
):
    invalid_utf8_ids = random.Random(0).choices(range(256), k=500)
    unknown_ids = [None, -1, 64, 50257, 2**31 - 1]
    ids_df = table(
        spark,
        "`odd.name` int, ids array<int>",
        [(1, invalid_utf8_ids), (2, None), (3, unknown_ids)],
    )
    assert rows(bpe.decode(ids_df, tokenizer)) == [
        (1, library_tokenizer.decode(invalid_utf8_ids)),
        (2, None),
        (3, "a"),
    ]
