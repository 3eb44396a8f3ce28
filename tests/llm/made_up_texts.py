"""Synthetic text generators and edge-case documents for the tests."""

import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCS_SCHEMA = "doc_id bigint, text string"
DOCS_WITH_SOURCE_SCHEMA = f"{DOCS_SCHEMA}, source string"

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé ñu".split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Éclair ÉCLAIR éclair İstanbul STRASSE straße",
    "no break em　wide\x85next\x1cfile\x00null",
    "😀 emoji 👩‍👩‍👧 and 漢字、かな。",
    "x" * 20_000,
    "again " * 3000,
    "\n\nfirst\r\n\r\nfirst\r\nlast\n",
)


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate ``num_words`` synthetic words."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_sentences(rng: random.Random, num_words: int) -> str:
    """Generate about ``num_words`` synthetic words as capitalized, punctuated sentences."""
    return " ".join(
        " ".join(generate_words(rng, 10)).capitalize() + "."
        for _ in range(num_words // 10)
    )


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` words replaced at random positions."""
    positions = set(rng.sample(range(len(words)), num_edits))
    return [
        f"edit{rng.randrange(10**6)}" if i in positions else word
        for i, word in enumerate(words)
    ]


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Tokenize ``text`` with a plain regex, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))


def write_corpus(
    output_dir: Path, texts: list[tuple], labels: list[tuple], items: list[tuple]
) -> str:
    """Write the corpus tables from (doc_id, text), (doc_id, quality, toxic) and (item_id, text)."""
    long, text = pa.int64(), pa.string()
    docs = [
        (i, content, None, ("a", "b", None)[i % 3], len(content) if content else None)
        for i, content in texts
    ]
    tables = {
        "documents": (
            docs,
            dict(doc_id=long, text=text, lang=text, source=text, n_chars=long),
        ),
        "labels": (labels, dict(doc_id=long, quality=pa.int32(), toxic=pa.int32())),
        "benchmark": (items, dict(item_id=long, text=text)),
    }
    for name, (rows, columns) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
