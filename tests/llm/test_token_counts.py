import numpy as np
import pytest

from adledger.llm.token_counts import (
    count_document_tokens,
    list_token_files,
    aggregate_token_counts,
)
from tests.llm.corpus import with_conflicting_columns

EOS_TOKEN_ID = 257

TOKEN_FILES = {
    "plain.bin": [5, 6, EOS_TOKEN_ID, 7, EOS_TOKEN_ID],
    "empty documents 100%.bin": [
        EOS_TOKEN_ID,
        EOS_TOKEN_ID,
        1,
        EOS_TOKEN_ID,
        EOS_TOKEN_ID,
    ],
    "open.bin": [1, EOS_TOKEN_ID, 2, 2, 2, 2, 2, 2, 2, 2, 2],
    "no separator.bin": [3] * 20,
    "bytes that straddle two ids.bin": [256, 1, 256, 1, EOS_TOKEN_ID],
    "nothing.bin": [],
    "below/long.bin": [4] * 45
    + [EOS_TOKEN_ID]
    + [4] * 3
    + [EOS_TOKEN_ID]
    + [4] * 5
    + [EOS_TOKEN_ID],
}


def reference_scan(name, tokens):
    start, doc_index = 0, 0
    for offset, token in enumerate(tokens):
        if token == EOS_TOKEN_ID:
            yield name, doc_index, start, offset - start, True
            start, doc_index = offset + 1, doc_index + 1
    if start < len(tokens):
        yield name, doc_index, start, len(tokens) - start, False


@pytest.mark.parametrize(
    ("dtype", "block_bytes"), [("<u2", 9), (">u4", 28), ("<u2", 2**20)]
)
def test_counts_match_reference_scan_for_any_block_size(
    spark, tmp_path, dtype, block_bytes
):
    (tmp_path / "below").mkdir()
    (tmp_path / "notes.txt").write_text("no tokens")
    for name, tokens in TOKEN_FILES.items():
        (tmp_path / name).write_bytes(np.array(tokens, dtype).tobytes() + b"\x01")
    counts = count_document_tokens(
        list_token_files(spark, str(tmp_path)), EOS_TOKEN_ID, dtype, block_bytes
    )
    actual = [
        (row.path.partition(f"{tmp_path}/")[2], *row[1:]) for row in counts.collect()
    ]
    assert sorted(actual) == sorted(
        row for file in TOKEN_FILES.items() for row in reference_scan(*file)
    )


def test_handles_blocks_with_many_separators(spark, tmp_path):
    dense_files = {
        "padded.bin": [5, 6, *[EOS_TOKEN_ID] * 7000, 7],
        "two whole stretches.bin": [EOS_TOKEN_ID] * 2048,
        "short documents.bin": np.random.default_rng(0)
        .choice([1, EOS_TOKEN_ID], 12_000)
        .tolist(),
    }
    for name, tokens in dense_files.items():
        np.array(tokens, "<u2").tofile(tmp_path / name)
    counts = count_document_tokens(
        list_token_files(spark, str(tmp_path)), EOS_TOKEN_ID, block_bytes=10_000
    )
    actual = [(row.path.rpartition("/")[2], *row[1:]) for row in counts.collect()]
    assert sorted(actual) == sorted(
        row for file in dense_files.items() for row in reference_scan(*file)
    )


def test_handles_duplicate_null_and_empty_file_listings(spark, tmp_path):
    path = tmp_path / "tokens.bin"
    np.array([1, 2, EOS_TOKEN_ID, 3, EOS_TOKEN_ID], "<u2").tofile(path)
    file_rows = [(str(path), 10), (str(path), 10), (None, 10), ("lost", None)]
    files = with_conflicting_columns(
        spark.createDataFrame(file_rows, "path string, length long"), "block", "ends"
    )
    assert aggregate_token_counts(
        count_document_tokens(files, EOS_TOKEN_ID)
    ).collect() == [(str(path), 2, 3, 2)]
    assert count_document_tokens(files.limit(0), EOS_TOKEN_ID).isEmpty()
    with pytest.raises(ValueError, match="separator"):
        count_document_tokens(files, 70_000)
