"""Synthetic documents, edge-case rows and reference helpers for the corpus tests."""

import os
import random
import re
from pathlib import Path

import pyarrow as pa
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = "position row size key count copies score rest starts shard document target component_id a.b".split()


def sample_data_dir(scale="sf0.01"):
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def build_shingles(text, width=5):
    words = split_lowercase_words(text)
    return (
        {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}
        if words
        else set()
    )


def random_text(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(
        f"{rng.choice(['w', 'W', 'é'])}{rng.randrange(vocab_size)}"
        for _ in range(num_words)
    )


def apply_random_edits(text, seed, num_edits):
    """Return the text with random words replaced, deleted or duplicated."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice(
            [[f"x{rng.randrange(10**6)}"], [], [words[i]] * 2]
        )
    return " ".join(words)


def edge_case_rows():
    """Return ``doc_id, text`` rows with null, blank, short, periodic and very long texts, and null and duplicate IDs."""
    duplicate_text = random_text("twice", 40)
    long_text = random_text("long", 60_000)
    return [
        (-7, None),
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "One"),
        (5, " oNE\n"),
        (6, "É a b \x1c \x00 😀"),
        (7, "é a b \x1c \x00 😀"),
        (8, duplicate_text),
        (8, duplicate_text),
        (9, duplicate_text.replace(" ", "\n\t")),
        (10, "a text that loses"),
        (10, "the text that wins"),
        (10, None),
        (None, duplicate_text),
        (11, "ha " * 700),
        (12, "ha " * 14),
        (13, "z" * 130),
        (14, long_text),
        (2**40, long_text[5:] + " more"),
    ]


def create_test_df(
    spark, rows, columns=(("doc_id", pa.int64()), ("text", pa.string()))
):
    """Create a three-partition DataFrame from the rows, with extra columns to test for name collisions."""
    table = pa.table(
        {
            name: pa.array([row[i] for row in rows], dtype)
            for i, (name, dtype) in enumerate(columns)
        }
    )
    extra_columns = [lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return (
        spark.createDataFrame(table)
        .repartition(3, columns[0][0])
        .select("*", *extra_columns)
    )


def get_texts_by_id(rows):
    """Map each non-null ID, in order, to its maximum text value, as the document comparison operators do."""
    texts = {}
    for doc_id, text in rows:
        if doc_id is not None:
            texts[doc_id] = max(texts.get(doc_id, ""), text or "")
    return dict(sorted(texts.items()))


def reference_connected_components(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}
