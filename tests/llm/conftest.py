"""Fixtures for our BPE tokenizer, the reference tokenizer from `tokenizers` and an empty corpus."""

import pyarrow.parquet as pq
import pytest
import tokenizers

from voxelmill.llm import bpe


@pytest.fixture(scope="session")
def tokenizer():
    return bpe.Tokenizer()


@pytest.fixture(scope="session")
def library_tokenizer():
    return tokenizers.Tokenizer.from_file(bpe.default_tokenizer_file())


@pytest.fixture(scope="session")
def library_ids(library_tokenizer):
    return lambda text: library_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="session")
def empty_corpus_dir(small_data_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in ("documents.parquet", "labels.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_table(f"{small_data_dir}/{name}").slice(0, 0), folder / name
        )
    return str(folder)
