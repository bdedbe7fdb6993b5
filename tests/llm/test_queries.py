"""Compare the built-in queries with Python or SQL references. Injected data is synthetic."""

import hashlib
import random
import re
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from adledger.llm import queries
from adledger.queries.shared import get_reference_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_key
from tests.llm.test_jaccard_join import brute_force_clusters

FRAGMENTS = [
    *"0123456789 .-@+()=:\"'_é😀\n",
    *"255 256 1.2. 4111 1111 a.b x@y. TOKEN api_key Secret AKIA ABCDEFGH12 abcdef012345".split(),
]


def extract_digits(match):
    return [int(char) for char in match[0] if char.isdigit()]


def is_card(match):
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(match)[::-1])
    )
    return 12 <= len(extract_digits(match)) <= 19 and sum(luhn_terms) % 10 == 0


SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def docs(sample_data):
    """Return the sample documents plus edge cases and fuzzed texts built from pattern fragments."""
    rng = random.Random(0)
    fuzzed_texts = [
        "".join(rng.choices(rng.sample(FRAGMENTS, rng.randint(6, 30)), k=120))
        for _ in range(400)
    ]
    injected_docs = [
        {"doc_id": 10**6 + n, "text": t}
        for n, t in enumerate([*EDGE_CASE_TEXTS, *fuzzed_texts])
    ]
    return (
        pq.read_table(sample_data / "sf0.001" / "documents.parquet").to_pylist()
        + injected_docs
    )


@pytest.fixture(scope="module")
def folder(sample_data, docs, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    pq.write_table(pa.Table.from_pylist(docs), path / "documents.parquet")
    table = pq.read_table(sample_data / "sf0.001" / "embeddings.parquet")
    rows = table.to_pylist()
    rng = np.random.default_rng(0)
    for i, row in enumerate(rows[:20] * 8):
        vector = row["embedding"] + rng.normal(0, 0.018, len(row["embedding"]))
        rows.append(row | {"vec_id": 10**6 + i, "embedding": vector})
    for i, vector in enumerate([None, [0] * 64, [None] * 64, [float("nan")] * 64]):
        rows.append({"vec_id": 50 * (10**5 + i), "embedding": vector, "label": 0})
    pq.write_table(
        pa.Table.from_pylist(rows, table.schema), path / "embeddings.parquet"
    )
    return str(path)


def assign_fold(doc, num_folds):
    return zlib.crc32(str(doc["doc_id"]).encode()) % num_folds


@pytest.mark.parametrize(
    ("query", "kinds"),
    [(queries.secret_spans, SECRET_RULES), (queries.personal_data_spans, PII_RULES)],
)
def test_base_spans_match_reference_regexes(spark, folder, docs, query, kinds):
    rows = collect_by_key(query(spark, folder))
    for doc in docs:
        row, matched_spans = rows[doc["doc_id"]], []
        for kind, (pattern, is_valid) in kinds.items():
            matches = list(filter(is_valid, re.finditer(pattern, doc["text"] or "")))
            assert row[f"n_{kind}"] == len(matches)
            matched_spans += [
                (match.start(), f"{kind}:{match.start()}:{match.end()}")
                for match in matches
            ]
        base_spans = [
            span for _, span in sorted(matched_spans, key=lambda pair: pair[0])
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert [
            s for s in row["spans"].split(",") if s.partition(":")[0] in kinds
        ] == base_spans
    assert all(sum(row[f"n_{kind}"] for row in rows.values()) for kind in kinds)


def test_predicts_language_of_held_out_documents(spark, folder, docs):
    rows = collect_by_key(queries.document_languages(spark, folder))
    assert all(
        rows[doc["doc_id"]]["held_out"] == (assign_fold(doc, 4) == 2) for doc in docs
    )
    held_out = [doc for doc in docs if assign_fold(doc, 4) == 2 and doc.get("lang")]
    assert (
        np.mean([rows[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out])
        >= 0.95
    )


def test_every_segmentation_is_lossless(spark, folder, docs):
    rows = (
        queries.sampled_segmentations(spark, folder)
        .select("doc_id", "lossless")
        .distinct()
    )
    assert sorted(rows.collect()) == sorted((doc["doc_id"], True) for doc in docs)


def test_packed_pieces_contain_every_token(spark, folder, docs, plain_ids):
    pieces = queries.packed_pieces(spark, folder).select("doc_id", "start", "ids_crc32")
    expected = [
        (doc["doc_id"], start, zlib.crc32(ids[start : start + 4096]))
        for doc in docs
        for ids in [np.array([*plain_ids(doc["text"]), 1], "<u4")]
        for start in range(0, len(ids), 4096)
    ]
    assert sorted(pieces.collect()) == sorted(expected)


def test_near_duplicates_match_brute_force(spark, folder, docs):
    rows = collect_by_key(queries.near_duplicate_classes(spark, folder))
    expected = brute_force_clusters(
        [doc["text"] for doc in docs], [doc["doc_id"] for doc in docs]
    )
    assert {
        doc_id: (row["n_links"], row["class_id"]) for doc_id, row in rows.items()
    } == expected


@pytest.mark.parametrize(
    "query", [queries.embedding_duplicates, queries.nearest_embeddings]
)
def test_query_matches_reference_sql(spark, folder, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(get_reference_sql(query)).to_arrow_table()
    actual = query(spark, folder).toArrow()
    sort_keys = [(name, "ascending") for name in expected.schema.names]
    assert actual.schema.types == expected.schema.types
    assert (
        actual.sort_by(sort_keys).to_pylist() == expected.sort_by(sort_keys).to_pylist()
    )
