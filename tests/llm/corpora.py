"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import create_df

# Input column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "doc",
    "hash",
    "content",
    "position",
    "rate",
    "seed",
    "copies",
    "found",
    "_salt",
    "a.b",
)


def generate_prose(seed, num_words):
    """Generate sentences of synthetic words and English stop words."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in", "is", "that", "for"])
        return "".join(
            rng.choices("ka lo mi ré tu sen dor ph ö ing".split(), k=rng.randint(2, 4))
        )

    return " ".join(
        generate_word() + rng.choice([""] * 10 + [",", ".", ".\n"])
        for _ in range(num_words)
    )


def generate_edge_case_texts():
    """Generate null, empty and very long texts, exact and near duplicates, shared passages and unusual characters."""
    passage = generate_prose("passage", 60)
    story = generate_prose("story", 900)
    return [
        None,
        None,
        "",
        " \t\n",
        "one",
        "Two words",
        "ÉCOLE école x\x0by\x0cz \x1c \U0001f600 <|endoftext|> it's 42\0",
        story,
        story,
        story.upper(),
        story + " more",
        story.replace(" ", "  ", 3),
        generate_prose("long", 30_000),
        "a" * 199,
        "b" * 200,
        "c" * 201,
        "ab " * 30_000,
        *(
            f"{generate_prose(i, i)} {passage} {generate_prose(-i, 40)}"
            for i in range(1, 45)
        ),
    ]


def create_documents_df(spark, texts, ids=None):
    return create_df(
        spark, zip(ids or range(len(texts)), texts), "doc_id bigint, text string"
    )


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def are_input_columns_preserved(df):
    return {
        row[name] for row in df.toArrow().to_pylist() for name in CONFLICTING_COLUMNS
    } == {"mine"}


def read(folder, table_name):
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def write_corpus_tables(folder, texts):
    """Write corpus tables and return their folder. Half of the texts share one source, and some have no source."""
    sources = ["big", None, "big", "Zebra", "big", "émile", "big", ""]
    vectors = [
        [random.Random(n * 8 + k).gauss(0, 1) for k in range(8)]
        for n in range(len(texts))
    ]
    vectors[:6] = [
        None,
        [0.0] * 8,
        [],
        [1.0, None],
        [float("nan")] * 8,
        [float("inf")] * 8,
    ][: len(vectors)]
    ids = pa.array([10 * (i - 3) for i in range(len(texts))], pa.int64())
    items = [generate_prose("passage", 60), None, ""][: len(texts)]
    tables = {
        "documents": {
            "doc_id": ids,
            "text": pa.array(texts, pa.string()),
            "source": pa.array(
                [sources[i % 8] for i in range(len(texts))], pa.string()
            ),
        },
        "embeddings": {
            "vec_id": ids,
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        },
        "benchmark": {
            "item_id": pa.array(range(len(items)), pa.int64()),
            "text": pa.array(items, pa.string()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)
