import os
import random
import zlib
from itertools import accumulate
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from assaylake.llm import direct_codes, queries
from assaylake.llm.direct_codes import DirectCodesReader
from assaylake.llm.token_files import read_token_files, read_token_at, write_token_files
from assaylake.llm.tokenizing import CachingEncoder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_rows


def get_tokenizer_path(filename: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def encode_unchunked(
    texts, tokenizer_file: str = queries.TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def expected_documents(rows) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0], row[1] or ""))
    ids = [[*tokens, 1] for tokens in encode_unchunked(row[1] for row in rows)]
    return list(
        zip(
            (row[0] for row in rows),
            accumulate(map(len, ids), initial=0),
            ids,
            strict=False,
        )
    )


@pytest.mark.parametrize(
    "distinct, length", [(1, 0), (1, 5), (257, 1024), (90_000, 200_001)]
)
def test_codes_round_trip_and_random_access_reads_few_bytes(distinct, length):
    rng = np.random.default_rng(distinct)
    values = rng.choice(rng.integers(2**32, size=distinct, dtype=np.uint32), length)
    mock_file = mock.Mock(wraps=pa.BufferReader(direct_codes.encode(values)))
    reader = DirectCodesReader(mock_file)
    assert reader.decode().tolist() == values.tolist()
    for position in range(length - 1, -1, -1 - length // 300):
        mock_file.reset_mock()
        assert reader[position] == values[position]
        assert sum(call.args[0] for call in mock_file.read_at.call_args_list) < 150
    with pytest.raises(IndexError):
        reader[length]


def test_frequent_ids_encode_to_one_chunk_regardless_of_magnitude():
    values = (50_000 - np.random.default_rng(0).zipf(1.3, 100_000) % 50_000).astype(
        np.uint32
    )
    assert len(direct_codes.encode(values)) < 1.7 * len(values)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_whole_text_encoding(name):
    parts = [*"aZé.,!?'s 7\n\t\r\x0b\x1c\x85\xa0 ́Σİ😀", "  ", "'re", "<|endoftext|>"]
    rng = random.Random(5)
    texts = [
        None,
        "",
        *("".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3_000)),
    ]
    for split_words in (True, False):
        encoder = CachingEncoder(
            Path(get_tokenizer_path(name)).read_text(encoding="utf-8"), split_words
        )
        for batch in (
            texts[:2],
            texts[:1_000],
            texts,
            texts[5:9],
            [generate_text("plain", 900)],
        ):
            actual = [ids.tolist() for ids in encoder.encode(pa.array(batch))]
            assert actual == encode_unchunked(batch, name)


def test_edge_case_rows_round_trip_across_multiple_files(spark, tmp_path):
    rows = [
        *((i * 7 % 40, generate_text(i, 30), "web") for i in range(40)),
        *EDGE_CASE_ROWS,
    ]
    output_dir = str(tmp_path / "jetons é 1")
    write_token_files(
        with_clashing_columns(documents(spark, rows)),
        output_dir,
        get_tokenizer_path(),
        1,
        300,
    )
    expected = expected_documents(rows)
    assert_same_rows(
        read_token_files(spark, output_dir).orderBy("start"), expected, ordered=True
    )
    assert len(list(Path(output_dir, "codes").iterdir())) > 10

    all_tokens = [token for _, _, ids in expected for token in ids]
    for position in (0, 1_234, len(all_tokens) - 1):
        assert read_token_at(spark, output_dir, position) == all_tokens[position]
    with pytest.raises(IndexError):
        read_token_at(spark, output_dir, len(all_tokens))


def test_empty_table_writes_empty_corpus(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), get_tokenizer_path(), 1)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_digest_query_returns_checksums_of_written_tokens(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in expected_documents(rows)
    ]
    assert_same_rows(queries.token_file_digests(spark, sample_dir), expected)
