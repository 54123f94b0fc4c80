"""Small test corpora. All texts, words and labels are synthetic."""

import random
import re
from itertools import product

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "aa": "ka lo mi ta ne su ri vo",
    "bb": "zhu gro bex dwy pfi qua sko yth",
    "cc": "él çà où ñi ür øy ži ță",
}

# Covers nulls in each column, texts without words, unusual whitespace and characters, and duplicate IDs and rows.
EDGE_CASE_ROWS = [
    (9001, None, "aa", "one"),
    (9002, "", None, "one"),
    (9003, " \t\r\n\x0b\x0c", "aa", None),
    (9004, "12345 !!! ???", "bb", "two"),
    (9005, "a b \x00 😀😀 İß\r\nA B", None, None),
    (9006, "the same row twice", "aa", "one"),
    (9006, "the same row twice", "aa", "one"),
    (9007, "one text of an id", "aa", "two"),
    (9007, "another text under that id", "aa", "two"),
    (None, "a row without an id", "aa", "one"),
    (None, None, None, None),
    (-(2**63), "x" * 300_000, "aa", "one"),
    (2**63 - 1, "tiny", "aa", "two"),
]
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "key row word mask listed size score hash partition order digest block place label kept a.b".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, length: int = 60, lang: str = "aa") -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    vocabulary = [
        "".join(parts)
        for count in (1, 2, 3)
        for parts in product(syllables, repeat=count)
    ]
    words = rng.choices(
        vocabulary, [1 / (rank + 5) for rank in range(len(vocabulary))], k=length
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [
            f"edit{rng.randrange(5)}"
        ] * rng.randrange(2)
    return " ".join(words)


def create_documents_df(spark, rows: list[tuple]):
    """Create a DataFrame from ``(doc_id, text, lang, source)`` tuples. The last two fields are optional."""
    records = [
        dict(zip(DOCUMENTS_SCHEMA.names, (*row, *("aa", "one")[len(row) - 2 :])))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)
    ).coalesce(2)


def create_labels_df(spark, rows: list[tuple]):
    records = [{"doc_id": doc_id, "label": label} for doc_id, label in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(
            records, pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
        )
    )
