"""Builders for small synthetic corpora, and helpers for collecting test results."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

SYLLABLES = {
    "en": "th er an ing ou st ly wh ea nd".split(),
    "de": "sch ung ei pf tz ü ä keit ge ch".split(),
    "ru": "ко на сть про ый же ли чи за ду".split(),
    "uk": "ї ння ько ві що ють ці ся ґа ри".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 34 !?",
    "😀 é́ İ ß ▁ \x00   中文",
    "a" * 5000,
]


def generate_text(seed, num_words, lang="en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark, texts, langs=None, ids=None):
    table = pa.table(
        {
            "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.array(langs or ["en"] * len(texts), pa.string()),
            "source": pa.nulls(len(texts), pa.string()),
            "n_chars": pa.array(
                [text and len(text) or None for text in texts], pa.int64()
            ),
        }
    )
    return spark.createDataFrame(table).coalesce(2)


def embeddings(spark, vectors, labels=None, ids=None, kind="double"):
    table = pa.table(
        {
            "vec_id": pa.array(range(len(vectors)) if ids is None else ids, pa.int64()),
            "embedding": pa.array(list(vectors), pa.list_(pa.type_for_alias(kind))),
            "label": pa.array(
                [0] * len(vectors) if labels is None else labels, pa.int32()
            ),
        }
    )
    return spark.createDataFrame(table).coalesce(2)


def with_conflicting_columns(df, *names):
    """Add the given columns, some that operators use internally, and one that needs quoting."""
    conflicting_names = [
        "id",
        "node",
        "count",
        "row",
        "key",
        "word",
        "bits",
        "tile",
        "rank",
        "size",
        "a.b c",
    ]
    return df.withColumns(
        {name: F.lit("extra") for name in [*conflicting_names, *names]}
    )


def collect_by_key(df, key="doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def components(ids, pairs) -> dict:
    """Map each id to its degree and the lowest id in its connected component, using DFS."""
    neighbours = {node: set() for node in ids}
    for a, b in pairs:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_ids = {}
    for start in sorted(ids):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return {node: (len(neighbours[node]), component_ids[node]) for node in ids}
