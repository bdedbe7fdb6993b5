import math
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from adledger.llm.packing import assemble_sequences, pack_documents
from adledger.llm.packing_plan import SubsetSumIndex, plan_patterns
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

HISTOGRAMS = st.dictionaries(st.integers(1, 30), st.integers(1, 5), max_size=8)


def count_packed_sequences(counts, capacity):
    patterns = plan_patterns(counts, capacity)
    packed_counts = Counter()
    for pieces, copies in patterns:
        assert copies > 0 and 0 < sum(pieces.elements()) <= capacity
        packed_counts.update(
            {length: count * copies for length, count in pieces.items()}
        )
    assert packed_counts == Counter(counts)
    return sum(pattern.copies for pattern in patterns)


@given(HISTOGRAMS, st.integers(1, 30))
@settings(deadline=None)
def test_subset_sum_index_counts_available_combinations(counts, gap):
    index = SubsetSumIndex(counts, 30)
    remaining = Counter(counts)
    complement = index.take_complement(gap)
    assert complement is None or (
        sum(complement) == gap and Counter(complement) <= remaining
    )
    remaining.subtract(complement or [])
    for size in (1, 2, 3):
        sums = Counter(map(sum, set(combinations(sorted(remaining.elements()), size))))
        assert index.ways[size].tolist() == [sums[total] for total in range(31)]
        assert complement is not None or not sums[gap]


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 10**12) | st.integers(1, 4)))
@settings(deadline=None)
def test_plan_packs_every_piece_exactly_once(counts):
    count_packed_sequences(counts, 30)


def test_exact_complements_avoid_best_fit_padding():
    assert count_packed_sequences({5: 2000, 4: 2000, 3: 2000}, 12) == 2000


def test_realistic_histogram_packs_near_optimally():
    lengths = (
        np.random.default_rng(0).lognormal(6.3, 1.1, 200_000).astype(int) % 4096 + 1
    )
    assert count_packed_sequences(
        Counter(lengths.tolist()), 4096
    ) <= 1.0005 * math.ceil(lengths.sum() / 4096)


def test_documents_round_trip_through_packed_sequences(spark, vocabulary, plain_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, n % 40) for n in range(150)),
        *["a " * 63] * 30,
        generate_text(0, 9000),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "length", "piece", "offset"
    )
    pieces = pack_documents(docs, vocabulary, end_id=1, capacity=64, with_ids=True)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(pieces).collect()
    }

    reconstructed = defaultdict(list)
    for row in sorted(pieces.collect()):
        ids = sequences[row.sequence_id][row.offset : row.offset + row.length]
        assert row.start == 64 * row.piece == len(reconstructed[row.doc_id])
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        reconstructed[row.doc_id] += ids
    assert reconstructed == {
        doc_id: [*plain_ids(text), 1] for doc_id, text in enumerate(texts)
    }
    num_tokens = sum(map(len, reconstructed.values()))
    assert (
        sum(map(len, sequences.values())) == num_tokens
        and max(map(len, sequences.values())) == 64
    )
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and len(sequences) <= num_tokens / 64 + 3
    )


def test_duplicate_rows_and_null_ids_pack_identically_across_partitionings(
    spark, vocabulary
):
    docs = documents(spark, ["a b c"] * 40 + [None] * 8, ids=[5, None] * 24)
    first, second = (
        sorted(pack_documents(docs.repartition(n), vocabulary, 1, 8).collect(), key=str)
        for n in (1, 5)
    )
    assert (
        first == second and len({(row.sequence_id, row.offset) for row in first}) == 48
    )
    assert len({row.sequence_id for row in first}) == 21


def test_handles_empty_input(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary, 1).isEmpty()
